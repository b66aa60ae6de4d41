"""Language identification by minimum cross-entropy over per-language character n-gram models.

All n-gram and continuation counts are computed in Spark. Each language also gets a calibration model
(``is_trial``), trained with one fold of the texts held out. The held-out cross-entropies estimate how unseen
texts in that language score, which calibrates rejection without assuming a distribution.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from reelmark.llm.arrays import (
    lengths_to_offsets,
    split_batches_by_bytes,
    sum_segments,
    preaggregate_counts,
)
from reelmark.llm.corpus import ModelBroadcast, doc_id
from reelmark.llm.kneser_ney import (
    CHARACTER_BITS,
    ORDER,
    Level,
    extract_char_ngrams,
    compute_ngram_probabilities,
)
from reelmark.storage.scratch import materialize, temporary_tables

UNDETERMINED = "und"

# Total n-gram budget across all models (up to 64 MB). Higher-order n-grams are pruned first.
MAX_NGRAMS = 2_000_000
MAX_LANGUAGES = 1_024

# Fraction of in-language texts that may be wrongly rejected.
FALSE_REJECTION_RATE = 0.005

_CALIBRATION_FOLDS = 8

# Cross-entropies are quantized into histogram bins of 1/64 bit.
_STEPS_PER_BIT = 64
_N_STEPS = 64 * _STEPS_PER_BIT

_BATCH_BYTES = 2 << 20


class LanguageModels(NamedTuple):
    """Each language's name, model, and tail probability for every cross-entropy bin."""

    names: list[str]
    models: list[list[Level]]
    tails: np.ndarray


def fit_language_models(docs: DataFrame, max_grams: int = MAX_NGRAMS) -> LanguageModels:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated."""
    is_calibration = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", is_calibration.alias("calibrates"), "text"
    )
    names = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    indexed = labelled.withColumn(
        "lang", array_position(lit(names).cast("array<string>"), col("lang")) - 1
    )
    with temporary_tables(docs.sparkSession):
        counts = materialize(
            _add_lower_order_counts(materialize(_count_ngrams(indexed)))
        )
        calibration_models = _collect_models(
            counts.filter("is_trial"), len(names), max_grams
        )
        tails = _compute_entropy_tail_probabilities(
            indexed.filter("calibrates"), calibration_models
        )
        return LanguageModels(
            names,
            _collect_models(counts.filter("NOT is_trial"), len(names), max_grams),
            tails,
        )


def identify_languages(
    docs: DataFrame,
    languages: LanguageModels,
    false_rejections: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``closest`` language, per-character ``cross_entropy`` and predicted ``lang``.

    A text is ``rejected``, with ``lang`` set to ``und``, if its p-value under the closest language is below
    ``false_rejections``. ``score`` is a confidence from 0 to 1 that increases with text length and the margin over
    the other languages, and is scaled down for rejected texts. Ties resolve to the first language name.

    Predictions depend only on the full, untruncated text, so null ids and duplicate rows need no special handling.
    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if no models were trained.
    Empty input returns an empty DataFrame.
    """
    broadcast = ModelBroadcast(docs.sparkSession, languages)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        models = broadcast.load()
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_predict_languages(models, batch["text"])}
            )

    schema = "doc_id BIGINT, closest STRING, cross_entropy DOUBLE, lead DOUBLE, typicality DOUBLE"
    is_rejected = col("closest").isNull() | (col("typicality") < false_rejections)
    score_scale = least(try_divide("typicality", lit(false_rejections)), lit(1.0))
    return (
        docs.select(doc_id(), "text")
        .mapInArrow(predict_partition, schema)
        .select(
            "doc_id",
            when(is_rejected, UNDETERMINED).otherwise(col("closest")).alias("lang"),
            coalesce("closest", lit(UNDETERMINED)).alias("closest"),
            coalesce(col("lead") * score_scale, lit(0.0)).alias("score"),
            "cross_entropy",
            is_rejected.alias("rejected"),
        )
    )


def _predict_languages(
    languages: LanguageModels, texts: pa.Array
) -> dict[str, pa.Array]:
    if not languages.names:
        nulls = pa.nulls(len(texts), pa.float64())
        return {
            "closest": nulls.cast(pa.string()),
            "cross_entropy": nulls,
            "lead": nulls,
            "typicality": nulls,
        }
    entropies, lengths = _compute_cross_entropies(languages.models, texts)
    best_lang = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    columns = {
        "closest": np.array(languages.names, object)[best_lang],
        "cross_entropy": min_entropy,
        # Adjacent characters are not independent, so scale the evidence by only the square root of the length.
        "lead": 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(axis=0),
        "typicality": languages.tails[best_lang, _quantize_entropies(min_entropy)],
    }
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    return {
        name: pc.if_else(has_letter, pa.array(values), None)
        for name, values in columns.items()
    }


def _compute_cross_entropies(
    models: list[list[Level]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each model and text, plus text lengths. Each distinct n-gram is looked up once."""
    ngrams, offsets = extract_char_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    lengths = np.diff(offsets)
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    bits = [
        -sum_segments(
            np.log2(compute_ngram_probabilities(model, distinct)).take(indices), offsets
        )
        for model in models
    ]
    return np.array(bits) / lengths, lengths


def _quantize_entropies(entropies: np.ndarray) -> np.ndarray:
    return np.minimum(entropies * _STEPS_PER_BIT, _N_STEPS - 1).astype(np.int64)


def _group_texts_by_key(
    batch: pa.RecordBatch, *key_columns: str
) -> Iterator[tuple[dict, pa.Array]]:
    """Group a batch by ``key_columns`` and return ``(key, texts)`` pairs."""
    groups = (
        pa.table(batch)
        .group_by(key_columns, use_threads=False)
        .aggregate([("text", "list")])
    )
    return zip(
        groups.select(key_columns).to_pylist(),
        (texts.values for texts in groups["text_list"]),
    )


def _with_key(key: dict, **columns: np.ndarray) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return pa.record_batch(
        {name: pa.repeat(value, len(batch)) for name, value in key.items()} | columns
    )


def _count_ngrams(docs: DataFrame) -> DataFrame:
    """Return the count ``n`` of each highest-order ``gram`` per ``lang``, for the full and calibration models."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            for key, texts in _group_texts_by_key(batch, "lang", "calibrates"):
                ngrams, counts = np.unique(
                    extract_char_ngrams(texts)[0], return_counts=True
                )
                yield _with_key(key, gram=ngrams, n=counts)

    schema = "lang BIGINT, calibrates BOOLEAN, gram BIGINT, n BIGINT"
    return (
        docs.mapInArrow(
            lambda batches: preaggregate_counts(count_batches(batches)), schema
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), expr("sum(if(calibrates, 0, n)) AS trial_n"))
        .selectExpr(
            "lang", "gram", "stack(2, false, n, true, trial_n) AS (is_trial, n)"
        )
        .filter("n > 0")
    )


def _add_lower_order_counts(highest_order: DataFrame) -> DataFrame:
    """Add lower-order continuation counts (distinct preceding characters) and each context's ``total``."""
    model_keys = ["lang", "is_trial"]
    lower_orders = (
        highest_order.withColumn("order", explode(lit(list(range(1, ORDER)))))
        .selectExpr(
            *model_keys,
            "order",
            f"shiftrightunsigned(gram, {CHARACTER_BITS} * ({ORDER - 1} - order)) AS extended",
        )
        .distinct()
        .groupBy(
            *model_keys,
            "order",
            shiftrightunsigned("extended", CHARACTER_BITS).alias("gram"),
        )
        .agg(count("*").alias("n"))
    )
    ngrams = highest_order.withColumn("order", lit(ORDER)).unionByName(lower_orders)
    context = expr(f"gram & (shiftleft(1L, {CHARACTER_BITS} * (order - 1)) - 1)")
    # Window partitions are bounded by the alphabet size: a context has at most one row per character.
    return ngrams.withColumn(
        "total", F.sum("n").over(Window.partitionBy(*model_keys, "order", context))
    )


def _collect_models(
    counts: DataFrame, n_languages: int, max_grams: int
) -> list[list[Level]]:
    """Build each language's model on the driver, pruned to an equal share of ``max_grams``.

    Lower orders take priority because pruned n-grams back off to them; within an order, the most frequent are kept.
    Counts are not comparable across orders: only the highest order holds raw occurrence counts.
    """
    counts = counts.withColumn("magnitude", floor(log2("n")))
    bucket_keys = ["lang", "order", "magnitude"]
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy("order", desc("magnitude"))
    )
    bucket_sizes = (
        counts.groupBy(*bucket_keys).count().withColumn("n_grams", running_total)
    )
    within_budget = F.broadcast(
        bucket_sizes.filter(col("n_grams") * n_languages <= max_grams)
    )
    retained_counts = counts.join(within_budget, bucket_keys, "left_semi")
    table = retained_counts.selectExpr(
        f"lang * {ORDER} + order - 1 AS level", "gram", "n", "total"
    ).toArrow()
    sorted_table = table.sort_by([("level", "ascending"), ("gram", "ascending")])
    levels, *columns = (column.to_numpy() for column in sorted_table.columns)
    offsets = lengths_to_offsets(np.bincount(levels, minlength=n_languages * ORDER))

    def build_level(index: int) -> Level:
        return Level.of(
            index % ORDER + 1,
            *(column[offsets[index] : offsets[index + 1]] for column in columns),
        )

    return [
        [build_level(lang * ORDER + order) for order in range(ORDER)]
        for lang in range(n_languages)
    ]


def _compute_entropy_tail_probabilities(
    docs: DataFrame, models: list[list[Level]]
) -> np.ndarray:
    """Return the conformal p-value, P(cross-entropy >= bin), for each language and histogram bin."""
    broadcast = ModelBroadcast(docs.sparkSession, models)

    def compute_entropy_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        calibration_models = broadcast.load()
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            for key, texts in _group_texts_by_key(batch, "lang"):
                (entropies,), _ = _compute_cross_entropies(
                    [calibration_models[key["lang"]]], texts
                )
                yield _with_key(key, step=_quantize_entropies(entropies))

    counts = (
        docs.mapInArrow(compute_entropy_bins, "lang BIGINT, step BIGINT")
        .groupBy("lang", "step")
        .count()
        .toArrow()
    )
    broadcast.release()
    histograms = np.zeros((len(models), _N_STEPS))
    histograms[counts["lang"].to_numpy(), counts["step"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    tail_counts = 1 + histograms[:, ::-1].cumsum(axis=1)[:, ::-1]
    return tail_counts / tail_counts[:, :1]
