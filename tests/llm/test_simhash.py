"""Tests for SimHash fingerprints, bit-sliced Hamming distances and duplicate groups, checked against brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from reelmark.llm import queries, simhash
from reelmark.llm.bit_slices import find_pairs_within_radius
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    make_edge_case_rows,
    reachable,
    min_non_null_id,
    generate_words,
)


def fingerprint(text: str | None) -> int:
    tokens = tokenize_lowercase(text)
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    hashes = [fingerprint(row[1]) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    groups = reachable(
        range(len(rows)),
        ((a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= 4),
    )
    min_ids = [
        min_non_null_id(rows[member][0] for member in groups[i])
        for i in range(len(rows))
    ]
    return [
        (row[0], f"{doc_hash:016x}", min_id, row[0] == min_id)
        for row, doc_hash, min_id in zip(rows, hashes, min_ids)
    ]


def make_near_duplicate_chain() -> list[tuple]:
    """Build chains of single-word edits, so that groups include texts that are only transitively connected."""
    rng = random.Random(2)
    texts = ["One two", "ONE\ttwo", "one two three four five"]
    for _ in range(3):
        words = generate_words(rng, 250)
        for _ in range(60):
            words[rng.randrange(250)] = "changed"
            texts.append(" ".join(words))
    return [*enumerate(rng.sample(texts, len(texts))), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "limits",
    [{}, {"BUCKET_FINGERPRINTS": 0, "SHARD_FINGERPRINTS": 4}],
    ids=["plain", "tiled"],
)
def test_groups_are_connected_components_of_similar_fingerprints(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(simhash, name, value)
    actual = (
        simhash.find_near_duplicates(documents(spark, make_near_duplicate_chain()))
        .drop("group", "variant")
        .collect()
    )
    assert_same_rows(actual, expected_groups(make_near_duplicate_chain()))
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) / 2
    )


def test_keeps_one_unmodified_row_per_group(spark):
    docs = documents(
        spark, [(5, "a b"), (5, "A B"), (6, "a  b"), *make_edge_case_rows()]
    )
    deduped = simhash.drop_near_duplicates(docs).collect()
    assert set(deduped) <= set(docs.collect())
    assert_same_rows(
        [row[:1] for row in deduped],
        zip([5, -3, -4, -5, -6, -7, -7, None, 2**63 - 1, -(2**63)]),
    )


def test_query_matches_brute_force_on_sample_corpus(spark, corpus):
    result_df = queries.near_duplicate_groups(spark, corpus.folder)
    assert result_df.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    assert_same_rows(result_df.collect(), expected_groups(corpus.documents.collect()))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_bit_sliced_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((1_500, 64)) < (radius + 0.5) / 128
    hashes = np.packbits(bit_flips).view(np.int64) ^ rng.integers(-(2**63), 2**63 - 1)
    starts = rng.integers(0, 700, 1_500)
    stops = rng.integers(500, 1_501, 1_500)
    in_range = (np.arange(1_500) >= starts[:, None]) & (
        np.arange(1_500) < stops[:, None]
    )
    expected = np.argwhere(
        in_range
        & (np.bitwise_count((hashes[:, None] ^ hashes).view(np.uint64)) <= radius)
    )
    actual = np.hstack(
        [
            np.stack(pairs)
            for pairs in find_pairs_within_radius(hashes, starts, stops, radius)
        ]
    )
    assert len(expected) and np.array_equal(actual.T, expected)


@pytest.mark.parametrize(
    "n_fingerprints, n_keys", [(10**6, 5), (10**9, 15), (5 * 10**10, 35)]
)
def test_lsh_masks_scale_with_corpus_size_without_false_negatives(
    n_fingerprints, n_keys
):
    masks = simhash._build_lsh_masks(n_fingerprints, 4)
    rng = random.Random(3)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(5_000)
    )
    assert len(masks) == n_keys and all(
        any(not mask & bits for mask in masks) for bits in differences
    )
