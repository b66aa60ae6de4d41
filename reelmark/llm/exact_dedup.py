"""Exact deduplication by most-significant-digit radix partitioning.

Texts are first grouped by length. Each round splits every group by the next bytes of its texts,
the radix digit. A text in a singleton group is unique, and the texts in a group with no bytes
remaining are equal. Grouping does not use hashes, so a collision cannot merge two texts.

The digit width grows each round: most texts are resolved after a few bytes, and long duplicates still
need few rounds. Groups are counted with partial aggregation and joined back as materialized tables,
which lets Spark split skewed groups.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
)

from reelmark.llm.corpus import (
    doc_id,
    deduplicate_by_group,
    with_merge_join_hint,
    variant,
)
from reelmark.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

INITIAL_PREFIX_BYTES = 64
PREFIX_GROWTH_FACTOR = 16
MAX_PREFIX_BYTES = 1 << 22

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after collapsing each run of ASCII whitespace to one space.

    Returns every row with ``doc_id``, the group's smallest id as ``keep_id``, ``group_size``, ``kept``,
    the ``text_sha256`` of the normalised text, and ``variant``. Other columns are ignored.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate rows are
    counted individually, and all rows with the smallest id are ``kept``. A null id is kept only if its group
    has no non-null id. Empty input gives empty output.
    """
    groups = materialize_result(
        docs.sparkSession, lambda: _group_by_normalized_text(docs)
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return groups.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "variant"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per :func:`find_exact_duplicates` group, with the smallest id and all its columns."""
    return deduplicate_by_group(docs, find_exact_duplicates(docs), "text_sha256")


def _normalized_bytes() -> Column:
    return regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def _group_by_normalized_text(docs: DataFrame) -> DataFrame:
    df = docs.select(
        doc_id(), variant(), _normalized_bytes().alias("rest")
    ).withColumns(
        {"text_sha256": sha2("rest", 256), "group": length("rest").cast("bigint")}
    )
    resolved_dfs = []
    prefix_bytes = INITIAL_PREFIX_BYTES
    while True:
        df, metrics = materialize_with_metrics(
            _split_groups_by_prefix(df, prefix_bytes), n_open=count("rest")
        )
        resolved_dfs.append(df.filter("rest IS NULL").drop("group", "rest"))
        if not metrics["n_open"]:
            return functools.reduce(DataFrame.unionByName, resolved_dfs)
        df = df.filter("rest IS NOT NULL")
        prefix_bytes = min(prefix_bytes * PREFIX_GROWTH_FACTOR, MAX_PREFIX_BYTES)


def _split_groups_by_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Split each ``group`` by the first ``prefix_bytes`` bytes of ``rest``, which becomes null for resolved rows."""
    df = df.drop("keep_id", "group_size").withColumn(
        "digit", substring("rest", 1, prefix_bytes)
    )
    candidate_groups = materialize(
        df.groupBy("group", "digit")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
        .withColumn("subgroup", monotonically_increasing_id())
    )
    return df.join(
        with_merge_join_hint(candidate_groups), ["group", "digit"], "left"
    ).selectExpr(
        "doc_id",
        "variant",
        "text_sha256",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "subgroup AS group",
        f"if(subgroup IS NOT NULL AND length(rest) > {prefix_bytes}, substring(rest, {prefix_bytes + 1}), NULL) AS rest",
    )
