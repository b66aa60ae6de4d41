"""Document scoring with a maximum-entropy language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus an end-of-text token. The most frequent words each get a dedicated
:mod:`maxent` symbol. The rest are hashed by suffix to shared symbols and split each symbol's probability
in proportion to their counts, so the model stays normalised over a vocabulary of any size.

Only a bounded head of the vocabulary is broadcast; counts for rarer words are looked up with a join. Training
runs for one epoch in synchronous rounds: tasks compute partial gradients for a mini-batch of documents, Spark
aggregates them, and the next round uses the updated weights.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from reelmark.functions.hashing import splitmix64_hash
from reelmark.llm.arrays import (
    lengths_to_offsets,
    flatten,
    split_batches_by_bytes,
    sum_segments,
    preaggregate_counts,
    unflatten,
)
from reelmark.llm.corpus import ModelBroadcast, doc_id, with_merge_join_hint
from reelmark.llm.maxent import (
    N_ROWS,
    N_SYMBOLS,
    WIDTH,
    MaxEnt,
    compute_preconditioned_gradient,
)
from reelmark.llm.words import WordSpans
from reelmark.operators.skew import hash_bucket
from reelmark.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

TRAINING_ROUNDS = 6
LEARNING_RATE = 0.5

# Word count and word length limits for the broadcast head vocabulary, which cap it at 13 MB.
HEAD_VOCAB_SIZE = 1 << 18
_HEAD_WORD_BYTES = 32

_N_SHARED_SYMBOLS = N_SYMBOLS // 4
_N_DEDICATED_SYMBOLS = N_SYMBOLS - _N_SHARED_SYMBOLS
_SYMBOL_TYPE = np.dtype("<u2")

# Target tokens per task. Each task emits a roughly model-sized gradient regardless of its input size.
_TOKENS_PER_GRADIENT = 1 << 25

# The gradient is sharded into this many blocks, each aggregated by a single task.
_GRADIENT_BLOCKS = 64
_BLOCK_WEIGHTS = N_ROWS * WIDTH // _GRADIENT_BLOCKS

# Batch sizes in bytes, for text and for encoded symbols.
_BATCH_BYTES = 2 << 20
_SYMBOL_BYTES = 1 << 18


class _HeadVocabulary(NamedTuple):
    """The most frequent words with their counts, in descending order."""

    words: pa.BinaryArray
    counts: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    rounds: int = TRAINING_ROUNDS,
    head_size: int = HEAD_VOCAB_SIZE,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score the full text of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (training
    set size) and two log10 probabilities: ``base_score`` under an add-one smoothed unigram baseline and
    ``score`` under the model. ``head_size`` controls how many words are broadcast and does not affect the result.

    A null text is treated as empty and has only the end-of-text token. Long texts are scored in chunks that keep
    their context. Duplicate rows and null ids are included in training and scoring. Other columns are ignored.
    With no training rows every token is out of vocabulary. Empty input returns an empty DataFrame.
    """
    if head_size < _N_DEDICATED_SYMBOLS or rounds < 1:
        raise ValueError(
            f"a round and a head of at least {_N_DEDICATED_SYMBOLS} words are needed"
        )
    input_df = docs.select(
        doc_id(), held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    return materialize_result(
        docs.sparkSession, lambda: _fit_and_score(input_df, rounds, head_size)
    )


def _fit_and_score(docs: DataFrame, rounds: int, head_size: int) -> DataFrame:
    vocabulary, metrics = materialize_with_metrics(
        _count_words(docs.filter("NOT held_out")), n=expr("coalesce(sum(n), 0)")
    )
    head, masses = _compute_head_and_masses(vocabulary, head_size)
    encoded = materialize(
        _encode_documents(docs, head).withColumn("row", monotonically_increasing_id())
    )

    model = MaxEnt.untrained(masses)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, math.ceil(metrics["n"] / rounds / _TOKENS_PER_GRADIENT))
    for round_idx in range(rounds):
        minibatch = encoded.filter(
            ~col("held_out") & (hash_bucket(["seed"], rounds) == round_idx)
        ).coalesce(n_tasks)
        model = model.moved(
            LEARNING_RATE
            / (1 + round_idx) ** 0.5
            * _compute_ascent_direction(minibatch, model)
        )

    rare_word_stats = (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(with_merge_join_hint(vocabulary.select("word", "n")), "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_counts")
        )
    )
    log_counts = col("head_counts") + coalesce("rare_counts", lit(0.0))
    return (
        _score_symbols(encoded, model, masses)
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            expr("n_head + coalesce(n_rare, 0) AS n_known"),
            lit(metrics["n"]).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - col("n_tokens") * log10(lit(metrics["n"] + metrics["n_rows"] + 1))
            ).alias("base_score"),
            (log_counts + col("symbol_score")).alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the tokens and per-text offsets. An empty token marks the end of each text."""
    words = WordSpans(pc.ascii_lower(texts))
    lengths = np.insert(words.lengths, words.bounds[1:], 0)
    return unflatten(
        words.data[words.in_word], lengths_to_offsets(lengths)
    ), words.bounds + np.arange(len(texts) + 1)


def _hash_to_shared_symbols(words: pa.Array) -> np.ndarray:
    """Hash each word's last three bytes to the shared symbol it uses if it has no dedicated one."""
    data, offsets = flatten(words)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    lengths = np.diff(offsets)
    suffixes = sum(
        padded[offsets[1:] + 2 - i] * np.where(i < lengths, 256**i, 0) for i in range(3)
    )
    return _N_DEDICATED_SYMBOLS + (
        splitmix64_hash(suffixes) % _N_SHARED_SYMBOLS
    ).astype(np.int64)


def _count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` with its shared ``symbol`` and count ``n``, pre-aggregating before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield pa.record_batch(
                pc.value_counts(_tokenize(batch["text"])[0]).flatten(),
                names=["word", "n"],
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in preaggregate_counts(count_batches(batches)):
            yield counts.append_column(
                "symbol", pa.array(_hash_to_shared_symbols(counts["word"]))
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word BINARY, n BIGINT, symbol BIGINT"
    )
    return partial_counts.groupBy("word").agg(
        F.min("symbol").alias("symbol"), F.sum("n").alias("n")
    )


def _compute_head_and_masses(
    vocabulary: DataFrame, head_size: int
) -> tuple[_HeadVocabulary, np.ndarray]:
    """Return the head vocabulary and each symbol's add-one count total. Shared symbols reserve 1 for unknown words."""
    # Prefilter by log-frequency bucket so that the final top-k merge sees few rows.
    magnitude = when(
        length("word") <= _HEAD_WORD_BYTES, 1 + floor(8 * log2("n"))
    ).otherwise(0)
    totals = (
        vocabulary.groupBy("symbol", magnitude)
        .agg(count("*"), F.sum(col("n") + 1))
        .toArrow()
    )
    symbols, magnitudes, n_words, mass = (
        column.to_numpy() for column in totals.columns
    )
    cumulative_words = np.bincount(magnitudes, n_words)[::-1].cumsum()
    frequent = vocabulary.filter(
        magnitude >= max(1, int(np.count_nonzero(cumulative_words >= head_size)) - 1)
    )
    table = frequent.orderBy(desc("n"), "word").limit(head_size).toArrow()
    head = _HeadVocabulary(table["word"].combine_chunks(), table["n"].to_numpy())

    masses = np.ones(N_SYMBOLS, np.int64)
    dedicated_masses = head.counts[:_N_DEDICATED_SYMBOLS] + 1
    np.add.at(masses, symbols, mass)
    np.subtract.at(
        masses, table["symbol"].to_numpy()[:_N_DEDICATED_SYMBOLS], dedicated_masses
    )
    masses[: len(dedicated_masses)] = dedicated_masses
    return head, masses


def _encode_documents(docs: DataFrame, head: _HeadVocabulary) -> DataFrame:
    """Encode each text as packed ``symbols``, with the summed log10 counts of head words and a list of rare words."""
    broadcast = ModelBroadcast(docs.sparkSession, head)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = broadcast.load()
        log_counts = np.log10(np.append(counts, 0) + 1)
        for batch in split_batches_by_bytes(batches, "text", 2 * _BATCH_BYTES):
            tokens, offsets = _tokenize(batch["text"])
            ranks = pc.index_in(tokens, words).fill_null(-1).to_numpy()
            is_rare = ranks < 0
            symbols = ranks.astype(_SYMBOL_TYPE)
            uses_shared_symbol = is_rare | (ranks >= _N_DEDICATED_SYMBOLS)
            symbols[uses_shared_symbol] = _hash_to_shared_symbols(
                tokens.filter(uses_shared_symbol)
            )
            n_rare = sum_segments(is_rare, offsets, np.int64)
            new_columns = {
                "symbols": unflatten(symbols, offsets),
                "n_tokens": np.diff(offsets),
                "n_head": np.diff(offsets) - n_rare,
                "head_counts": sum_segments(log_counts[ranks], offsets),
                "rare_words": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare), tokens.filter(is_rare)
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "held_out", "seed")}
                | new_columns
            )

    schema = (
        "doc_id BIGINT, held_out BOOLEAN, seed BIGINT, symbols BINARY, n_tokens BIGINT, n_head BIGINT, "
        "head_counts DOUBLE, rare_words ARRAY<BINARY>"
    )
    return docs.withColumn("seed", xxhash64("doc_id", "text")).mapInArrow(
        encode_partition, schema
    )


def _compute_ascent_direction(encoded: DataFrame, model: MaxEnt) -> np.ndarray:
    """Compute the preconditioned gradient of the model weights over the given documents."""
    broadcast = ModelBroadcast(encoded.sparkSession, model)

    def accumulate_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_model = broadcast.load()
        acc = np.zeros((2, N_ROWS * WIDTH), np.uint32)
        for batch in split_batches_by_bytes(batches, "symbols", _SYMBOL_BYTES):
            current_model.add_gradient(
                acc, *flatten(batch["symbols"], _SYMBOL_TYPE), batch["seed"].to_numpy()
            )
        for block, counts in enumerate(np.split(acc, _GRADIENT_BLOCKS, axis=1)):
            yield pa.record_batch(
                {"block": [block], "counts": [_compress_counts(counts)]}
            )

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((2, _BLOCK_WEIGHTS), np.int64))
        for batch in split_batches_by_bytes(batches, "counts"):
            for row in batch.to_pylist():
                totals[row["block"]] += _decompress_counts(row["counts"])
        for block, total in totals.items():
            yield pa.record_batch(
                {
                    "block": [block],
                    "step": [compute_preconditioned_gradient(*total).tobytes()],
                }
            )

    partial_counts = encoded.select("seed", "symbols").mapInArrow(
        accumulate_gradient, "block BIGINT, counts BINARY"
    )
    direction = np.zeros((_GRADIENT_BLOCKS, _BLOCK_WEIGHTS), np.float32)
    for row in (
        partial_counts.repartition("block")
        .mapInArrow(reduce_blocks, "block BIGINT, step BINARY")
        .collect()
    ):
        direction[row.block] = np.frombuffer(row.step, np.float32)
    broadcast.release()
    return direction


def _compress_counts(counts: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress the counts. Most are small, so grouping bytes by significance compresses best."""
    return pa.compress(
        counts.flatten().view(np.uint8).reshape(-1, 4).T.copy(), "zstd", asbytes=True
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed, 2 * 4 * _BLOCK_WEIGHTS, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.stack(planes, axis=1).view(np.uint32).reshape(2, -1)


def _score_symbols(encoded: DataFrame, model: MaxEnt, masses: np.ndarray) -> DataFrame:
    """Replace ``symbols`` with ``symbol_score``, the sum of log10(probability / mass) over a document's symbols."""
    broadcast = ModelBroadcast(encoded.sparkSession, model)
    log_masses = np.log10(masses)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained_model = broadcast.load()
        for batch in split_batches_by_bytes(batches, "symbols", _SYMBOL_BYTES):
            symbols, offsets = flatten(batch["symbols"], _SYMBOL_TYPE)
            scores = sum_segments(
                trained_model.log10_probabilities(symbols, offsets)
                - log_masses[symbols],
                offsets,
            )
            yield batch.drop_columns("symbols").append_column(
                "symbol_score", pa.array(scores)
            )

    input_df = encoded.drop("seed", "rare_words")
    return input_df.mapInArrow(
        score_partition,
        f"{input_df.drop('symbols').schema.toDDL()}, symbol_score DOUBLE",
    )
