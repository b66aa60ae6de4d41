"""Read and write a corpus as compressed token ids, sorted by ``doc_id``.

The output directory contains ``blocks`` and ``manifest.json``. ``blocks`` is a Parquet dataset with one row
per :mod:`rans` block, including its documents' ids and lengths; documents never span blocks. The manifest
stores the shared frequency table and each shard's start offset. Blocks can be decoded independently.
"""

import bisect
import codecs
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reelmark.llm.arrays import (
    lengths_to_offsets,
    flatten,
    split_batches_by_bytes,
    unflatten,
)
from reelmark.llm.chunks import (
    BYTE_CHARACTERS,
    PORTION_BYTES,
    ChunkEncoder,
    is_plain_word,
    read_tokenizer,
)
from reelmark.llm.corpus import doc_id
from reelmark.llm.rans import RansCoder, quantize_frequencies
from reelmark.storage.files import publishing, read_text_file, write_text_file
from reelmark.storage.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    scratch_path,
    temporary_tables,
)

FORMAT = "rans-token-blocks-1"

# Maximum tokens per block, unless a single document exceeds it.
BLOCK_TOKENS = 1 << 21

_BLOCKS_SCHEMA = (
    "shard INT, start_in_shard BIGINT, n_tokens BIGINT, first_id BIGINT, last_id BIGINT, "
    "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, block BINARY"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new directory, published only when complete.

    The frequency table is computed over all tokens. Null texts are treated as empty and yield only ``end_id``.
    Null ids sort first; rows with duplicate ids are all written, ordered by their tokens. Other columns are
    ignored. Empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    n_symbols = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    token_dtype = np.min_scalar_type(n_symbols - 1)
    with publishing(spark, path) as staging_dir, temporary_tables(spark):
        tokens_path = scratch_path(spark, "tokens")
        _tokenize_documents(docs, tokenizer_json, end_id, token_dtype).write.parquet(
            tokens_path, compression="zstd"
        )
        tokens = spark.read.parquet(tokens_path)
        frequencies = quantize_frequencies(
            _count_tokens(tokens, n_symbols, token_dtype)
        )
        blocks = _encode_shards(tokens, frequencies, token_dtype, block_tokens)
        blocks.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(f"{staging_dir}/blocks")
        shard_sizes = dict(
            _read_blocks(spark, staging_dir).groupBy("shard").sum("n_tokens").collect()
        )
        starts = lengths_to_offsets(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=-1) + 1)
            ]
        )
        manifest = {
            "format": FORMAT,
            "end_id": end_id,
            "shard_starts": starts,
            "frequencies": frequencies,
        }
        write_text_file(
            spark,
            f"{staging_dir}/manifest.json",
            json.dumps(manifest, default=np.ndarray.tolist),
        )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``ids``, including the end id.

    If ``between`` is set, only documents in that inclusive id range are read, decoding from the nearest
    checkpoints. A corrupt block fails the job.
    """
    manifest = json.loads(read_text_file(spark, f"{path}/manifest.json"))
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} has the unknown format {manifest['format']!r}")
    manifest_bc = spark.sparkContext.broadcast(
        (np.array(manifest["frequencies"]), manifest["shard_starts"])
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, shard_starts = manifest_bc.value
        coder = RansCoder(frequencies)
        for batch in split_batches_by_bytes(batches, "block"):
            for row in batch.to_pylist():
                yield _decode_block_documents(
                    row, coder, shard_starts[row["shard"]], between
                )

    blocks = _read_blocks(spark, path)
    if between:
        blocks = blocks.where(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    return blocks.mapInArrow(
        decode_batches, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _decode_block_documents(
    row: dict, coder: RansCoder, shard_start: int, between: tuple[int, int] | None
) -> pa.RecordBatch:
    """Decode one block's documents, optionally filtered to an inclusive id range."""
    doc_ids = row["doc_ids"]
    start, stop = 0, len(doc_ids)
    if between:
        start = bisect.bisect_left(doc_ids, between[0], lo=doc_ids.count(None))
        stop = bisect.bisect_right(doc_ids, between[1], lo=start)
    bounds = lengths_to_offsets(row["lengths"])[start : stop + 1]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids[start:stop], pa.int64()),
            "start": shard_start + row["start_in_shard"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": unflatten(
                coder.decode(row["block"], bounds[0], bounds[-1]), bounds - bounds[0]
            ),
        }
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids`` packed as ``token_dtype`` integers."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_bc.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        encoder = ChunkEncoder(
            lambda chunks: _encode_chunks(tokenizer, chunks, token_dtype)
        )
        end_bytes = np.array(end_id, token_dtype).tobytes()
        for batch in split_batches_by_bytes(batches, "text", PORTION_BYTES):
            token_ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"]), end_bytes, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})

    return docs.select(doc_id(), "text").mapInArrow(
        tokenize_batches, "doc_id BIGINT, ids BINARY"
    )


def _encode_chunks(
    tokenizer: Tokenizer, chunks: pa.StringArray, token_dtype: np.dtype
) -> pa.BinaryArray:
    """Tokenize chunks. Plain words use the tokenizer's model directly, at a third of the full pipeline's cost."""
    data, offsets = flatten(chunks)
    byte_level_text = codecs.charmap_decode(data, "strict", BYTE_CHARACTERS)[0]
    tokenize_word = tokenizer.model.tokenize
    token_ids, bounds = [], [0]
    for (start, end), is_plain in zip(
        itertools.pairwise(offsets.tolist()), is_plain_word(chunks).tolist()
    ):
        if is_plain:
            token_ids += [
                token.id for token in tokenize_word(byte_level_text[start:end])
            ]
        else:
            token_ids += tokenizer.encode(
                str(data[start:end], "utf-8"), add_special_tokens=False
            ).ids
        bounds.append(len(token_ids))
    return unflatten(np.array(token_ids, token_dtype), np.array(bounds))


def _count_tokens(
    tokens: DataFrame, n_symbols: int, token_dtype: np.dtype
) -> np.ndarray:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_symbols, np.int64)
        for batch in split_batches_by_bytes(batches, "ids"):
            counts += np.bincount(
                flatten(batch["ids"], token_dtype)[0], minlength=n_symbols
            )
        yield pa.record_batch(
            {"symbol": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition_tokens, "symbol BIGINT, n BIGINT")
        .groupBy("symbol")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=n_symbols
    )


def _encode_shards(
    tokens: DataFrame, frequencies: np.ndarray, token_dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Range-partition documents by id into sorted shards and encode each shard as blocks."""
    frequencies_bc = tokens.sparkSession.sparkContext.broadcast(frequencies)
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies_bc.value)
        shard = TaskContext.get().partitionId()
        start = 0
        for batch in split_batches_by_bytes(
            batches, "ids", block_tokens * token_dtype.itemsize
        ):
            (symbols, bounds), doc_ids = (
                flatten(batch["ids"], token_dtype),
                batch["doc_id"],
            )
            metadata = [
                shard,
                start,
                len(symbols),
                pc.min(doc_ids).as_py(),
                pc.max(doc_ids).as_py(),
            ]
            row = [
                *metadata,
                doc_ids.to_pylist(),
                np.diff(bounds),
                coder.encode(symbols),
            ]
            yield pa.record_batch([[value] for value in row], schema=schema)
            start += len(symbols)

    return (
        tokens.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(encode_batches, _BLOCKS_SCHEMA)
    )
