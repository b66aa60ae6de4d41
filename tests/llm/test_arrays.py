"""The helpers that work on whole batches inside a task."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmark.llm.arrays import (
    iter_bounded_slices,
    flatten,
    preaggregate_counts,
    unflatten,
    rebatch_by_key,
)
from reelmark.llm.words import WordSpans
from tests.llm.corpora import split

TEXTS = st.lists(st.none() | st.text("ab \t\n\x0b\x1c\0é ", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_found_and_hashed_by_all_their_bytes(texts):
    found = WordSpans(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split(text) for text in texts]
    spelled = [word for own in expected for word in own]
    assert found.per_text.tolist() == list(map(len, expected))
    assert found.single_spaced()[0].decode() == "".join(f"{word} " for word in spelled)
    assert (
        len(set(zip(spelled, found.hashes())))
        == len(set(spelled))
        == len(set(found.hashes()))
    )


def test_a_slice_of_binary_values_survives_flattening():
    values = pa.array([b"skip", b"\1\0\2\0", None, b"", b"\3\0"])[1:]
    flat, bounds = flatten(values, "<u2")
    assert (flat.tolist(), bounds.tolist()) == ([1, 2, 3], [0, 2, 2, 2, 3])
    assert unflatten(flat, bounds).to_pylist() == [b"\1\0\2\0", b"", b"", b"\3\0"]


def test_an_item_beyond_the_limit_gets_a_range_of_its_own():
    sizes = np.array([2, 0, 3, 9, 1, 4, 1])
    assert list(iter_bounded_slices(sizes, 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
        slice(6, 7),
    ]


def test_groups_are_never_parted():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2],
        [3],
        [4],
    ]


def test_totals_are_whole_although_they_leave_in_portions():
    keys = np.random.default_rng(0).integers(0, 40, (30, 10))
    portions = list(
        preaggregate_counts(
            (pa.record_batch({"key": own, "n": [2] * 10}) for own in keys), max_rows=32
        )
    )
    totals = sum(
        (Counter(dict(zip(*portion.to_pydict().values()))) for portion in portions),
        Counter(),
    )
    assert len(portions) > 1 and totals == Counter(keys.ravel().tolist() * 2)
