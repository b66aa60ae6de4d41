"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import create_dataframe

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "aa": "ka lo mi nu ta re si po va ne du gi".split(),
    "bb": "sch ung ein tz ver ach keit pf ß ür ob len".split(),
    "cc": "жи ко ла ны ве ст ом ря ду ще пи ть".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row kept group variant rest digit node score size lot copies rate extra held_out ids seed n calibrates "
    "keep_id text_sha256 passages start shard target weight"
).split()


def generate_words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate a string of ``n_words`` space-separated random words."""
    return " ".join(generate_words(rng, n_words, lang))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, blank and very long text, extreme and repeated IDs, and duplicates."""
    rng = random.Random(0)
    duplicate_row = (-7, generate_text(rng, 70), "aa", "web")
    return [
        (-1, None, "aa", "web"),
        (-2, "", None, None),
        (-3, " \t\r\n\x0b\x0c ", "bb", ""),
        (
            -4,
            "ÉCLAIR Éclair no break \U0001f3ac nul\0byte <|endoftext|> it's 42",
            None,
            "é",
        ),
        (-5, generate_text(rng, 170_000), "aa", None),
        (-6, "kaka" * 3_000, "aa", "web"),
        duplicate_row,
        duplicate_row,
        (-7, generate_text(rng, 60, "bb"), "bb", "web"),
        (None, generate_text(rng, 65), "aa", "books"),
        (None, None, None, None),
        (2**63 - 1, "lone", "aa", "books"),
        (-(2**63), "12 34 !", "cc", "books"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, with extra columns to test name collisions."""
    df = create_dataframe(spark, DOCUMENTS_SCHEMA, rows).coalesce(n_partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    """Split text into words, lowercasing only ASCII letters."""
    return split((text or "").encode().lower().decode())


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or ``None`` if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            union = components[left] | components[right]
            components |= dict.fromkeys(union, union)
    return components
