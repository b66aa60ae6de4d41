"""Tests for the end-to-end pipeline and for every query on an empty corpus."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from reelmark.llm import queries
from reelmark.storage.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.tables import write_rows

QUERIES = [
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.token_file_index,
    queries.document_quality,
    queries.embedding_duplicate_groups,
    queries.document_languages,
    queries.token_round_trip,
    queries.source_mix,
    queries.texts_without_repeated_passages,
    corpus_pipeline.run,
]


def write_corpus(folder: Path, docs: list[tuple], labels: list[tuple]) -> str:
    write_rows(folder / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    write_rows(folder / "labels.parquet", "doc_id BIGINT, quality INT", labels)
    write_rows(
        folder / "embeddings.parquet",
        "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
        [],
    )
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (doc_id, generate_text(rng, 80), "aa", "abc"[doc_id % 3])
        for doc_id in range(90)
    ]
    # Synthetic low-quality text: uppercase words separated by symbols.
    corrupted = [
        (100 + i, generate_text(rng, 80).upper().replace(" ", "### "), "aa", "a")
        for i in range(40)
    ]
    duplicates = [
        (200, clean[0][1].replace(" ", "\n "), "aa", "b"),
        clean[1],
        (None, clean[2][1], None, None),
    ]
    near_duplicate = (300, clean[3][1].capitalize(), "aa", "c")
    rows = [*clean, *corrupted, *duplicates, near_duplicate, *make_edge_case_rows()[:3]]
    folder = write_corpus(
        tmp_path,
        rows,
        [(row[0], int(row in clean)) for row in [*clean[:60], *corrupted[:30]]],
    )

    dfs = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], folder)))
    _, filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in dfs
    )

    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    assert filtered == Counter(row[0] for row in [*clean, *duplicates, near_duplicate])
    assert (exact_deduped, near_deduped) == (
        Counter([*range(90), 300]),
        Counter(range(90)),
    )
    assert (
        Counter(doc_id % 3 for doc_id in mixed.elements()) == {0: 15, 1: 30, 2: 45}
        and encoded == mixed
    )
    result = sorted(corpus_pipeline.run(spark, folder).collect())
    assert result == sorted(dfs[-1].collect())
    assert all(
        row.decoded_sha256 == hashlib.sha256(clean[row.doc_id][1].encode()).hexdigest()
        for row in result
    )
