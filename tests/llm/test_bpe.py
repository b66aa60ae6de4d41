"""Tests comparing BPE with the tokenizers library, and the segment tree with a brute-force pair scan."""

import hashlib
import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmark.llm import bpe, chunks, merge_tree, queries
from reelmark.llm.arrays import lengths_to_offsets
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows
from tests.tables import create_dataframe

# Text fragments that exercise edge cases in the pre-tokenization regex.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x85\xa0        \u3000\u200b",
    *"aZé1٣.,!'中\0\u0301—\U0001f600",
    *["  ", "'s", "'ll", "'T", " the", "aaaaaaaa", "<|", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def codec() -> bpe.Codec:
    return bpe.Codec(bpe.Vocabulary.load())


def encode_to_bytes(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@pytest.mark.parametrize("fewest", [1, 10**6], ids=["in lockstep", "one by one"])
def test_tree_merges_leftmost_lowest_rank_pair_first(monkeypatch, fewest):
    monkeypatch.setattr(merge_tree, "FEWEST_IN_LOCKSTEP", fewest)
    rules = [
        (3, 0, 7),
        (0, 0, 3),
        (1, 0, 4),
        (3, 3, 5),
        (0, 1, 6),
        (4, 6, 8),
        (2, 7, 9),
        (5, 5, 10),
    ]
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    rng = random.Random(1)
    sequences = [
        rng.choices(range(3), [6, 3, 1], k=length)
        for length in range(70)
        for _ in range(4)
    ]
    ids, offsets = merge_tree.MergeRules(np.array(rules)).apply(
        np.array(sum(sequences, [])), lengths_to_offsets(list(map(len, sequences)))
    )
    for tokens, actual in zip(sequences, np.split(ids, offsets[1:-1])):
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(itertools.pairwise(tokens))
            if pair in ranks
        ]:
            rank, index = min(candidates)
            tokens[index : index + 2] = rules[rank][2:]
        assert actual.tolist() == tokens


def test_edge_case_texts_match_reference_ids_regardless_of_cache_state(
    codec, tokenizer, monkeypatch
):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 150_000)
    rng = random.Random(2)
    encoder = chunks.ChunkEncoder(codec.encode_chunks)
    for _ in range(8):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(20)))
            for _ in range(800)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encode_to_bytes(tokenizer, text) for text in texts
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(codec, tokenizer, texts):
    ids = chunks.ChunkEncoder(codec.encode_chunks).encode(pa.array(texts))
    assert ids.to_pylist() == [encode_to_bytes(tokenizer, text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer):
    encoded_df = bpe.encode(documents(spark, make_edge_case_rows()))
    expected_ids = [encode_to_bytes(tokenizer, row[1]) for row in make_edge_case_rows()]
    assert_same_rows(
        encoded_df.collect(),
        [
            (row[0], len(id_bytes) // 4, id_bytes)
            for row, id_bytes in zip(make_edge_case_rows(), expected_ids)
        ],
    )
    assert_same_rows(
        bpe.decode(encoded_df).collect(),
        [(row[0], row[1] or "") for row in make_edge_case_rows()],
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_decoding_invalid_id_sequences_matches_reference(spark, tokenizer):
    rng = random.Random(3)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 50_257, 2**32 - 1], k=12)
        for _ in range(300)
    ]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in enumerate(sequences)
    ]
    decoded = bpe.decode(
        create_dataframe(spark, "doc_id BIGINT, ids BINARY", [*rows, (-1, None)])
    ).collect()
    assert sorted(decoded) == [
        (-1, ""),
        *enumerate(tokenizer.decode_batch(sequences, skip_special_tokens=False)),
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(
            json.loads(chunks.read_tokenizer()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="only byte-level BPE"):
        bpe.Vocabulary.load(str(path))


def test_round_trip_query_returns_token_counts_and_hashes(spark, corpus, tokenizer):
    expected = []
    for row in corpus.documents.collect():
        ids = encode_to_bytes(tokenizer, row.text)
        text = (row.text or "").encode()
        expected.append(
            (
                row.doc_id,
                len(ids) // 4,
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text).hexdigest(),
            )
        )
    result_df = queries.token_round_trip(spark, corpus.folder)
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_same_rows(result_df.collect(), expected)
