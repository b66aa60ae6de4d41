"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

When fingerprints are split into bands of bits, two within Hamming distance ``r`` differ in at most ``r``
bands (Manku, Jain and Das Sarma, 2007). Distinct fingerprints are bucketed by every combination of all but
``r`` bands and compared only within buckets, with no false negatives. Oversized buckets are split into
tiles. Each task emits only a spanning forest of its matches rather than the full edge list.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when, xxhash64

from reelmark.llm.arrays import (
    expand_segment_indices,
    split_batches_by_bytes,
    rebatch_by_key,
)
from reelmark.llm.bit_slices import BITS, find_pairs_within_radius
from reelmark.llm.components import UnionFind, find_connected_components
from reelmark.llm.corpus import doc_id, deduplicate_by_group, variant
from reelmark.llm.tiles import assign_shards, replicate_to_tiles
from reelmark.llm.words import WordSpans
from reelmark.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Bucket keys are widened until the expected bucket size for random fingerprints is at most this.
BUCKET_FINGERPRINTS = 512

# Buckets with more fingerprints than this are split into shards of about this size.
SHARD_FINGERPRINTS = 2_048

# A row's role in its tile: self-join within its shard, probe side (guest) or build side (host).
_OWN_SHARD, _GUEST, _HOST = range(3)

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, the hex ``fingerprint``, ``component_id`` (the smallest
    id in the component), ``kept``, and the ``group`` and ``variant`` columns required by
    :func:`deduplicate_by_group`. Other input columns are ignored.

    Texts are ASCII-lowercased and never truncated. A text shorter than ``shingle_words`` forms a single
    shingle. Null or blank texts get fingerprint zero and are matched like any other. Duplicate rows get
    the same result; a null id is kept only if its group has no non-null id. Empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {BITS // 2 - 1}"
        )
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    components = materialize_result(
        docs.sparkSession, lambda: _find_components(fingerprints, max_distance)
    )
    return fingerprints.join(components, "node").selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "component_id",
        "doc_id <=> component_id AS kept",
        "group",
        "variant",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group: the smallest id, with all its columns."""
    return deduplicate_by_group(
        docs, find_near_duplicates(docs, shingle_words, max_distance), "group"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            hashes, n_shingles = _hash_shingles(
                WordSpans(pc.ascii_lower(batch["text"])), shingle_words
            )
            yield batch.drop_columns("text").append_column(
                "node", pa.array(_compute_majority_bits(hashes, n_shingles))
            )

    texts = docs.select(doc_id(), variant(), "text")
    return texts.mapInArrow(
        fingerprint_batches, "doc_id BIGINT, variant BIGINT, node BIGINT"
    )


def _hash_shingles(
    words: WordSpans, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the shingle count per text."""
    normalized, word_bounds = words.single_spaced()
    n_shingles = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    text_idx, shingle_idx = expand_segment_indices(n_shingles)
    word_idx = words.bounds[text_idx] + shingle_idx
    starts = word_bounds[word_idx]
    ends = (
        word_bounds[np.minimum(word_idx + shingle_words, words.bounds[text_idx + 1])]
        - 1
    )
    shingles = [
        normalized[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
        ),
        n_shingles,
    )


def _compute_majority_bits(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, counted with per-byte histograms."""
    n_texts = len(n_shingles)
    histogram_offsets = np.repeat(np.arange(n_texts) * 256, n_shingles)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=n_texts * 256).reshape(
            n_texts, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view("<i8")


def _find_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct fingerprint (``node``) to its ``component_id`` and representative fingerprint (``group``)."""
    nodes, metrics = materialize_with_metrics(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = find_connected_components(
        nodes,
        _find_spanning_edges(
            nodes, _build_lsh_masks(metrics["n_rows"], radius), radius
        ),
    )
    return nodes.join(components, "node", "left").selectExpr(
        "node",
        "coalesce(component_id, first_id) AS component_id",
        "coalesce(leader, node) AS group",
    )


def _build_lsh_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one."""
    n_key_bands = 1
    while (
        n_key_bands < radius
        and n_fingerprints
        > BUCKET_FINGERPRINTS << BITS * n_key_bands // (radius + n_key_bands)
    ):
        n_key_bands += 1
    band_masks = [
        int(bits.sum())
        for bits in np.array_split(1 << np.arange(BITS), radius + n_key_bands)
    ]
    return [
        sum(key_bands) for key_bands in itertools.combinations(band_masks, n_key_bands)
    ]


def _find_spanning_edges(nodes: DataFrame, masks: list[int], radius: int) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tiles, roles, fingerprints = (column.to_numpy() for column in batch.columns)
            roots = fingerprints[
                _find_roots_in_tiles(tiles, roles, fingerprints, radius)
            ]
            yield pa.record_batch({"node": fingerprints, "neighbor": roots}).filter(
                fingerprints != roots
            )

    bucket_keys = array(
        *(xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    )
    bucketed = nodes.select("node", explode(bucket_keys).alias("bucket"))
    role = (
        when(expr("host = guest"), _OWN_SHARD)
        .when(expr("shard = guest"), _GUEST)
        .otherwise(_HOST)
    )
    return (
        replicate_to_tiles(
            assign_shards(bucketed, ["bucket"], "node", SHARD_FINGERPRINTS)
        )
        .select(
            xxhash64("bucket", "host", "guest").alias("tile"),
            role.alias("role"),
            "node",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "role")
        .mapInArrow(emit_edges, "node BIGINT, neighbor BIGINT")
    )


def _find_roots_in_tiles(
    tiles: np.ndarray, roles: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest row index connected to each row within its tile. Rows must be sorted by tile and role."""
    n_rows = len(tiles)
    next_rows = np.arange(1, n_rows + 1)
    build_rows = np.append(np.flatnonzero(roles == _HOST), n_rows)
    scan_starts = np.choose(
        roles, [next_rows, build_rows[np.searchsorted(build_rows, next_rows)], n_rows]
    )
    union_find = UnionFind(n_rows)
    for left, right in find_pairs_within_radius(
        fingerprints, scan_starts, np.searchsorted(tiles, tiles, side="right"), radius
    ):
        union_find.unite(left, right)
    return union_find.roots
