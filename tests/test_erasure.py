"""Tests for erasing user data from table copies. All input lines are synthetic."""

import pytest

from reelmark.errors import DataError
from reelmark.jobs.erasure import erase_users
from tests.comparing import assert_same_rows
from tests.stops import stopped
from tests.tables import read_rows, write_rows

ERASED_LINES = ["7\t1\t2\t3", "  007,1", "+7|x", "7", "7 remark"]
RETAINED_LINES = ["77\t7", "\t7", "7x", "", "-7 1", f"{2**64 + 7}\t1"]


def test_interrupted_erasure_resumes_and_preserves_other_rows(
    spark, dataset_of, tmp_path
):
    retained_ratings = [(8, 7, 3, 1), (8, 7, 3, 1), (2**32 + 7, 1, None, None)]
    data = dataset_of(
        ratings=[(7, 1, 3, 1), (7, 1, 3, 1), (7, 2, 99, None), *retained_ratings],
        rater_lines=enumerate(RETAINED_LINES + ERASED_LINES),
        target_users=[(7,), (7,), (5,)],
    )
    output_path = tmp_path / "erased"
    tables = ("ratings", "rater_lines")

    def run_erasure(users_path: str = data.path("target_users")) -> list:
        return sorted(
            erase_users(
                spark, data.folder, users_path, str(output_path), tables
            ).collect()
        )

    with stopped("rater_lines"):
        run_erasure()
    assert [folder.name for folder in output_path.iterdir()] == ["ratings"]
    expected_report = [
        ("rater_lines", 5, 0, 6),
        ("rater_lines", 7, 5, 6),
        ("ratings", 5, 0, 3),
        ("ratings", 7, 3, 3),
    ]
    assert run_erasure() == run_erasure() == expected_report
    assert_same_rows(read_rows(output_path / "ratings" / "rows"), retained_ratings)
    assert_same_rows(
        read_rows(output_path / "rater_lines" / "rows"), enumerate(RETAINED_LINES)
    )

    write_rows(tmp_path / "more.parquet", "user_id BIGINT", [(7,), (8,)])
    with pytest.raises(DataError, match="other users"):
        run_erasure(str(tmp_path / "more.parquet"))
