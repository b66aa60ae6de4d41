"""Tests for exact deduplication, checked against grouping by full text in Python."""

import hashlib
import random
import re

from reelmark.llm import exact_dedup, queries
from tests.brute_force import group_rows
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    min_non_null_id,
)


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def make_boundary_rows() -> list[tuple]:
    """Build rows whose texts end or first differ at chunk boundaries, plus duplicates that differ in whitespace."""
    base = generate_text(random.Random(1), 4_000)
    texts = [
        base[:length] + suffix
        for length in (63, 64, 65, 1_087, 1_088, 20_000)
        for suffix in ("", "x", "y", "x", "é", "è")
    ]
    texts += [
        "a b",
        "a \t\n b",
        "a\x0bb",
        " a b",
        "\n\na b",
        "a b ",
        "a b",
        "A b",
        "a\x1cb",
        *["crowd"] * 200,
    ]
    return [*enumerate(texts), (None, "a b"), *make_edge_case_rows()]


def test_groups_documents_by_normalized_text(spark):
    rows = [(row[0], normalize_whitespace(row[1])) for row in make_boundary_rows()]
    expected = []
    for text, group in group_rows(rows, position=1).items():
        min_id, digest = (
            min_non_null_id(doc_id for doc_id, _ in group),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        expected += [
            (doc_id, min_id, len(group), doc_id == min_id, digest)
            for doc_id, _ in group
        ]
    assert_same_rows(
        exact_dedup.find_exact_duplicates(documents(spark, make_boundary_rows()))
        .drop("variant")
        .collect(),
        expected,
    )


def test_keeps_one_unmodified_row_per_text(spark):
    docs = documents(
        spark,
        [
            (5, "a b"),
            (5, "a  b"),
            (6, "a b"),
            (None, "c"),
            (None, "c"),
            *make_edge_case_rows(),
        ],
    )
    rows = docs.collect()
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    groups = group_rows((normalize_whitespace(row.text), row.doc_id) for row in rows)
    expected = [
        (text, min_non_null_id(doc_id for _, doc_id in group))
        for text, group in groups.items()
    ]
    assert deduped_df.columns == docs.columns and set(deduped_df.collect()) <= set(rows)
    assert_same_rows(
        [(normalize_whitespace(row.text), row.doc_id) for row in deduped_df.collect()],
        expected,
    )


def test_query_matches_reference_sql(spark, larger_corpus):
    groups_df = queries.exact_duplicate_groups(spark, larger_corpus.folder)
    assert_matches_sql(
        groups_df, larger_corpus.folder, queries.EXACT_DUPLICATE_GROUPS_SQL
    )
