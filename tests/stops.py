"""Fault injection for interrupting a job as it commits its output."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from reelmark.storage import files


@contextmanager
def stopped(
    at_folder: str = "", skip: int = 0, after_rename: bool = False
) -> Iterator[None]:
    """Inject and expect a failure when committing a folder whose name contains ``at_folder``.

    The first ``skip`` matching folders commit normally. With ``after_rename`` the job fails just
    after its output becomes visible; otherwise it fails just before.
    """
    move_folder = files.move_folder
    match_counter = itertools.count()

    def move_or_fail(spark, source: str, target: str) -> None:
        should_fail = (
            at_folder in target.rsplit("/", 1)[1] and next(match_counter) == skip
        )
        if after_rename or not should_fail:
            move_folder(spark, source, target)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "move_folder", move_or_fail)
        yield
