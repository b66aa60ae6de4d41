"""The entropy coder and the token files, by exact round trips. Blocks are damaged on purpose."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmark.llm import queries
from reelmark.llm.rans import (
    PROBABILITY_BITS,
    RansCoder,
    CorruptBlock,
    quantize_frequencies,
)
from reelmark.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.stops import stopped

SYMBOLS = np.minimum(np.random.default_rng(1).zipf(1.2, 300_000), 70_000)


@pytest.fixture(scope="module")
def coder() -> RansCoder:
    return RansCoder(quantize_frequencies(np.bincount(SYMBOLS)))


@pytest.mark.parametrize("n_symbols", [0, 1, 511, 513, 2_048, 2_049, 300_000])
def test_encode_decode_round_trip(coder, n_symbols):
    assert np.array_equal(
        coder.decode(coder.encode(SYMBOLS[:n_symbols])), SYMBOLS[:n_symbols]
    )


@pytest.mark.parametrize("counts", [[0], [0, 0, 0], [10**15, 0, 1]])
def test_round_trip_with_degenerate_and_zero_counts(counts):
    frequencies = quantize_frequencies(np.array(counts))
    symbols = np.arange(9_000) % len(counts)
    assert frequencies.min() >= 1 and frequencies.sum() == 1 << PROBABILITY_BITS
    assert np.array_equal(
        RansCoder(frequencies).decode(RansCoder(frequencies).encode(symbols)), symbols
    )


def test_encoded_size_is_close_to_entropy(coder):
    counts = np.unique(SYMBOLS, return_counts=True)[1]
    assert (
        len(coder.encode(SYMBOLS)) * 8
        < 1.03 * -(counts * np.log2(counts / len(SYMBOLS))).sum()
    )


def test_checkpoints_allow_decoding_past_corrupt_segment(coder):
    block = bytearray(coder.encode(SYMBOLS))
    block[len(block) // 8] ^= 1
    assert np.array_equal(
        coder.decode(bytes(block), 140_000, 230_001), SYMBOLS[140_000:230_001]
    )
    for corrupt_block in (
        bytes(block),
        coder.encode(SYMBOLS)[:-4],
        b"\1\0\0\0" + bytes(8),
        b"",
    ):
        with pytest.raises(CorruptBlock):
            coder.decode(corrupt_block)


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, tokenizer, tmp_path, as_if_large
):
    rng = random.Random(2)
    path = str(tmp_path / "tokens")
    rows = [
        *(
            (doc_id, generate_text(rng, 50, "cc") + ".\n\n")
            for doc_id in rng.sample(range(90), 90)
        ),
        *make_edge_case_rows(),
    ]
    write_token_files(documents(spark, rows), path, end_id=70_000, block_tokens=3_000)
    stored = read_token_files(spark, path).orderBy("start").collect()

    token_ids = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 70_000]
        for row in rows
    ]
    expected = [
        (row[0], len(ids), np.array(ids, "<u4").tobytes())
        for row, ids in zip(rows, token_ids)
    ]
    assert_same_rows([(row.doc_id, row.n_tokens, row.ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *itertools.accumulate(row.n_tokens for row in stored[:-1]),
    ]
    rows_in_range = (
        read_token_files(spark, path, between=(-2, 40)).orderBy("start").collect()
    )
    assert rows_in_range == [row for row in stored if row.doc_id in range(-2, 41)]


def test_interrupted_write_leaves_no_output_and_corrupt_file_raises(spark, tmp_path):
    docs = documents(spark, [(1, generate_text(random.Random(3), 500))])
    path = tmp_path / "tokens"
    with stopped():
        write_token_files(docs, str(path), end_id=2)
    assert not list(tmp_path.iterdir())

    write_token_files(docs, str(path), end_id=2)
    (file,) = path.glob("blocks/*.parquet")
    (row,) = pq.read_table(file).to_pylist()
    corrupt_row = row | {"block": row["block"][:-200] + bytes(200)}
    pq.write_table(pa.Table.from_pylist([corrupt_row], pq.read_schema(file)), file)
    with pytest.raises(Exception, match="CorruptBlock"):
        read_token_files(spark, str(path)).collect()


def test_token_file_index_matches_sample_corpus(spark, corpus, tokenizer):
    expected, start = [], 0
    for row in corpus.documents.orderBy("doc_id").collect():
        ids = np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    index_df = queries.token_file_index(spark, corpus.folder)
    assert index_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(index_df.collect()) == expected
