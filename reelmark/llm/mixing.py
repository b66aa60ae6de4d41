"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

A source's target gives each of its documents an expected copy count, such as 1.4. The integer part is
always included. The fractional parts are rounded in pairs, randomly transferring mass until one is
0 or 1 (Deville and Tillé, 1998). Mass is measured in words, so each document's expected copy count is
preserved and each source ends within one document of its target. A pair's residual is paired with the
next document, and the residuals of groups of a few dozen are combined at the next level of a reduction tree.
"""

import functools
import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from reelmark.llm.corpus import doc_id, with_merge_join_hint
from reelmark.llm.words import WORD_PATTERN
from reelmark.operators.ranking import number_rows
from reelmark.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

MAX_COPIES = 3

# Number of residuals combined at each node of the reduction tree.
FAN_IN = 64

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weight_by_source_name(
    weights: Mapping[str, float], otherwise: float = 0.0
) -> Weighting:
    """Return a weighting by source name, defaulting to ``otherwise`` for unlisted and null sources."""
    _validate_weights([*weights.values(), otherwise])

    def with_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        source_weight = try_element_at(weight_map.cast("map<string, double>"), "source")
        return sources.withColumn(
            "weight", coalesce(source_weight, lit(float(otherwise)))
        )

    return with_weights


def weight_cyclically(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    _validate_weights(weights)

    def with_weights(sources: DataFrame) -> DataFrame:
        weight = lit([float(weight) for weight in weights])[
            ((col("place") - 1) % len(weights)).cast("int")
        ]
        return (
            number_rows(sources, [asc_nulls_last("source")])
            .withColumn("weight", weight)
            .drop("place")
        )

    return with_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document copy counts, allocating ``share`` of the total word count to sources by weight.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed by
    weight. Returns one row per input row, with ``doc_id``, ``size`` (in words), ``source_size``, the source's
    ``target``, ``taken`` (words sampled), ``copies`` and ``source``. Other columns are ignored. The result is
    deterministic for the same rows and seed, regardless of row order or partitioning.

    Null is treated as a separate source. Texts that are null or have no words get size 0 and are never
    sampled; long texts are never split. Rows with the same id (including null), text and source are rounded
    together as one document. Empty input produces empty output.
    """
    doc_sizes = materialize(
        docs.select(doc_id(), *_sampling_key_columns(seed), _size())
    )
    plan = _with_copy_counts(
        doc_sizes, doc_sizes, weighting, share, max_copies, col("size") > 0
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` according to its copy count from :func:`plan_mix`, preserving all columns."""
    doc_sizes = materialize(docs.select(*_sampling_key_columns(seed), _size()))
    keyed_docs = docs.select(*_sampling_key_columns(seed), struct("*").alias("row"))
    plan = _with_copy_counts(
        keyed_docs,
        doc_sizes,
        weighting,
        share,
        max_copies,
        col("row.text").rlike(WORD_PATTERN),
    )
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("weights are needed, and none may be negative")


def _size() -> Column:
    return (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )


def _sampling_key_columns(seed: int) -> list[Column]:
    """Return ``source`` and ``lot``, a seeded hash that determines a row's tree position and random draws."""
    return [
        col("source"),
        xxhash64(lit(seed), col("doc_id").cast("bigint"), "text").alias("lot"),
    ]


def _with_copy_counts(
    df: DataFrame,
    doc_sizes: DataFrame,
    weighting: Weighting,
    share: float,
    max_copies: int,
    has_words: Column,
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError("the share may not be negative, and one copy must be allowed")
    source_targets = _compute_source_targets(doc_sizes, weighting, share, max_copies)
    rounded_up = materialize_result(
        df.sparkSession, lambda: _round_fractional_copies(doc_sizes, source_targets)
    )
    extra_copies = with_merge_join_hint(rounded_up.withColumn("extra", lit(1)))
    joined = _null_safe_left_join(
        _null_safe_left_join(df, extra_copies, "source", "lot"),
        source_targets,
        "source",
    )
    copy_count = when(has_words, floor("rate") + coalesce("extra", lit(0))).otherwise(0)
    return joined.withColumn("copies", copy_count.cast("int"))


def _null_safe_left_join(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Left join with null-safe equality. Spark broadcasts a small materialized ``right``, or splits skewed keys."""
    right = right.withColumnsRenamed({name: f"stored_{name}" for name in key})
    join_conditions = [col(name).eqNullSafe(col(f"stored_{name}")) for name in key]
    return left.join(right, join_conditions, "left").drop(
        *(f"stored_{name}" for name in key)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weighting: Weighting, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``n_documents``, ``target`` and the sampling ``rate`` to reach it."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    sources, metrics = materialize_with_metrics(
        weighting(totals), n_words=expr("coalesce(sum(source_size), 0)")
    )
    max_words = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = max_words < col("weight") * words_per_weight
        remaining_words = share * metrics["n_words"] - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    targets = sources.withColumn(
        "target", least(max_words.cast("double"), col("weight") * words_per_weight)
    )
    return targets.withColumn(
        "rate", expr("coalesce(try_divide(target, source_size), 0D)")
    )


def _round_fractional_copies(
    doc_sizes: DataFrame, source_targets: DataFrame
) -> DataFrame:
    """Return the ``source`` and ``lot`` of documents whose fractional copy count is rounded up."""
    sampling_units = (
        doc_sizes.filter("size > 0")
        .groupBy("source", "lot")
        .agg(F.sum("size").alias("size"))
    )
    residuals = (
        _null_safe_left_join(sampling_units, source_targets, "source")
        .filter("rate % 1 > 0")
        .selectExpr(
            "source",
            "struct(lot, size, size * (rate % 1) AS mass) AS held",
            "pmod(lot, n_documents) AS node",
        )
    )
    selected_by_level = []
    for level in itertools.count():
        nodes, metrics = materialize_with_metrics(
            _reduce_level(residuals, level), last_node=F.max("node")
        )
        selected_by_level.append(
            nodes.select("source", explode("winners").alias("lot"))
        )
        residuals = nodes.drop("winners")
        if not metrics["last_node"]:
            break
    is_root_selected = _deterministic_uniform(lit("root"), col("held.lot")) * col(
        "held.size"
    ) < col("held.mass")
    return functools.reduce(
        DataFrame.unionByName,
        selected_by_level,
        residuals.filter(is_root_selected).select("source", "held.lot"),
    )


def _reduce_level(residuals: DataFrame, level: int) -> DataFrame:
    """Reduce each parent ``node``'s children to the rounded-up keys (``winners``) and one residual (``held``)."""
    parents = residuals.groupBy("source", expr(f"node div {FAN_IN}").alias("node"))
    children = col("children")
    initial_state = struct(children[0].alias("held"), array().alias("winners"))
    state_type = "struct<held: struct<lot: bigint, size: bigint, mass: double>, winners: array<bigint>>"
    final_state = aggregate(
        F.slice(children, 2, size(children)),
        initial_state.cast(state_type),
        _make_pivotal_sampling_step(level),
    )
    children_by_parent = parents.agg(sort_array(collect_list("held")).alias("children"))
    return children_by_parent.select("source", "node", inline(array(final_state)))


def _make_pivotal_sampling_step(level: int) -> Callable[[Column, Column], Column]:
    def merge_residual(state: Column, incoming: Column) -> Column:
        """Move as much mass as possible to one of two residuals, with probabilities that preserve both expectations."""
        current = state["held"]
        selected = state["winners"]
        total_mass = current["mass"] + incoming["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            rounded_up_state = _build_sampling_state(
                donor.withField("mass", total_mass - recipient["size"]),
                array_append(selected, recipient["lot"]),
            )
            return when(total_mass >= recipient["size"], rounded_up_state).otherwise(
                _build_sampling_state(recipient.withField("mass", total_mass), selected)
            )

        max_mass = least(current["size"], total_mass)
        min_mass = greatest(total_mass - incoming["size"], lit(0.0))
        current_is_recipient = (
            _deterministic_uniform(lit(level), incoming["lot"]) * (max_mass - min_mass)
            < current["mass"] - min_mass
        )
        return when(current_is_recipient, transfer_mass(current, incoming)).otherwise(
            transfer_mass(incoming, current)
        )

    return merge_residual


def _build_sampling_state(residual: Column, selected: Column) -> Column:
    return struct(residual.alias("held"), selected.alias("winners"))


def _deterministic_uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)
