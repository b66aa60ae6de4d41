"""Detect exact and near-duplicate passages across documents using seed-chain-align.

1. Extract sparse seeds from each document. Each occurrence of a seed is joined to its source, the occurrence
   with the smallest document id, so a passage in a million documents produces a million matches, not all pairs.
2. Chain the matches of each (document, source) pair.
3. Align each chain word by word on excerpts of the two documents, extending it at both ends.
4. Using one source per seed can miss a passage whose seeds all occur even earlier in scattered fragments, or are
   ambiguous because they repeat within a text. Wherever a span has only such seeds and no exact alignment
   covers it, use every n-gram of the minimum passage length as a seed and repeat the steps on that small set.
   Every other exact duplicate has a seed that points directly to its first occurrence, so none is missed.
5. Near-duplicate passages can be missed in the same way, so align each seed near uncovered words with every
   earlier document that contains it. Candidates are compared in tiles, whose count is quadratic in the candidates.
   Very frequent seeds are therefore prefiltered, in linear time, to candidates that share enough nearby words.

Sources are computed with partial aggregation and materialized before joining, so Spark can split skewed keys.
Every collected list belongs to a single document and is bounded by that document's length.
"""

import itertools
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmark.functions.arrow import elements
from reelmark.llm.arrays import (
    run_start_mask,
    iter_bounded_slices,
    lengths_to_offsets,
    flatten,
    split_batches_by_bytes,
    unflatten,
    rebatch_by_key,
)
from reelmark.llm.chaining import (
    EDIT_COST,
    Alignment,
    Match,
    build_chains,
    find_minimum_cover,
    find_long_alignments,
)
from reelmark.llm.corpus import doc_id, with_merge_join_hint, variant
from reelmark.llm.holders import (
    WORD_TYPE,
    Excerpts,
    min_end_match_words,
    hash_runs_near_seeds,
)
from reelmark.llm.seeds import (
    find_first_occurrences,
    in_any_range,
    compute_minimizers,
    number_repeated_seeds,
)
from reelmark.llm.words import WordSpans
from reelmark.storage.scratch import (
    clean_up_shuffle_files,
    materialize,
    materialize_with_metrics,
    materialize_result,
)

# A seed's ``spot`` packs its word position into the low bits and its document's variant into the high bits.
_PLACE_BITS = 32
_PLACE_MASK = (1 << _PLACE_BITS) - 1

_ANCHORS_AT_ONCE = 1 << 18

# Each tile compares about this many candidate occurrences of a seed with as many that need a source.
TILE_EXCERPTS = 2_048

# Above this many tile rows, prefiltering a seed's candidates is cheaper than replicating them.
_CROWDED_ROWS = 2

# In the prefilter shuffles, one n-gram takes about as much space as this many words.
_WORDS_PER_RUN = 8

# Each chunk of tiles holds twice the corpus word count, or this many words if that is larger.
_LEAST_PORTION_WORDS = 1 << 25

_DOCUMENT = ["doc_id", "variant"]
_PAIR = [*_DOCUMENT, "source_id", "source_variant"]
_SPOT = ["place", "first", "known_start", "known_end", "seeks"]
_PASSAGE = [*_DOCUMENT, "source_id", *Alignment._fields]
_PASSAGE_SCHEMA = ", ".join(f"{name} BIGINT" for name in _PASSAGE)

# ``is_first`` marks a seed's first occurrence in its document, which can be a source; ``is_open`` seeds need one.
_SKETCH_SCHEMA = (
    "doc_id BIGINT, variant BIGINT, words BINARY, "
    "seeds ARRAY<STRUCT<seed: BIGINT, place: INT, is_first: BOOLEAN, is_open: BOOLEAN, recurs: BOOLEAN>>"
)


@dataclass(frozen=True)
class PassageConfig:
    """Passages have at least ``min_words`` words; any exact match of ``seed_words + window - 1`` words has a seed."""

    min_words: int = 50
    seed_words: int = 8
    window: int = 14

    def __post_init__(self) -> None:
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window - 1 > self.min_words
        ):
            raise ValueError(
                "a seed and its window must be positive and fit into the shortest passage"
            )

    @property
    def margin(self) -> int:
        """Maximum number of words an alignment may extend beyond its outermost seeds."""
        return 2 * self.min_words


class _Seeds(NamedTuple):
    """The seeds of a batch. Positions are batch-wide, and ``recurs`` flags seeds that repeat within their text."""

    places: np.ndarray
    hashes: np.ndarray
    is_open: np.ndarray
    recurs: np.ndarray


def find_repeated_passages(
    docs: DataFrame, settings: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with a source document that has a smaller id.

    The columns are ``doc_id``, ``variant``, ``start``, ``end``, ``source_id``, ``source_start``, ``source_end``
    and ``n_edits``. Positions are zero-based word offsets with exclusive ends. Passages may overlap; together they
    cover every sequence of ``min_words`` words that also appears in a document with a smaller id.

    Matching is sensitive to case and punctuation but ignores whitespace between words. Texts are never
    truncated, and null texts have no words. A text is not compared with itself or with others that share its id.
    Rows with a null id are skipped, other columns are ignored, and empty input produces empty output.
    """

    def search() -> DataFrame:
        sketches = materialize(
            _build_sketches(texts, partial(_select_sparse_seeds, settings))
        )
        sources = _find_seed_sources(sketches)
        chains = _materialize_and_free_shuffles(
            _build_anchor_chains(_build_anchors(sketches, sources), settings)
        )
        aligned = _materialize_and_free_shuffles(
            _align_chains(chains, sketches, settings)
        )
        uncertain_docs = _join_uncertain_seeds_and_passages(
            texts, _find_uncertain_seed_positions(chains, sources), aligned
        )
        dense_sketches = _materialize_and_free_shuffles(
            _build_sketches(uncertain_docs, partial(_select_unresolved_runs, settings))
        )
        dense_settings = PassageConfig(
            settings.min_words, seed_words=settings.min_words, window=1
        )
        dense_chains = materialize(
            _build_anchor_chains(
                _build_anchors(dense_sketches, _find_seed_sources(dense_sketches)),
                dense_settings,
            )
        )
        known_passages = aligned.unionByName(
            _materialize_and_free_shuffles(
                _align_chains(dense_chains, dense_sketches, dense_settings)
            )
        )
        occurrences = _materialize_and_free_shuffles(
            _find_multi_source_occurrences(sketches, sources, known_passages, settings)
        )
        return known_passages.unionByName(
            _align_with_all_candidates(occurrences, sketches, settings)
        )

    texts = docs.filter("doc_id IS NOT NULL").select(
        doc_id(), _truncated_variant_hash(), "text"
    )
    return materialize_result(docs.sparkSession, search)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, keeping each only in its first document.

    Return every input row, including duplicates, with ``doc_id``, ``n_words``, ``n_removed_words``, its
    ``passages``, their ``source_ids`` and the remaining ``text``. Null texts and texts with no repeated passages
    are unchanged.
    """
    fields = struct(
        "start", "end", "source_id", "source_start", "source_end", "n_edits"
    )
    grouped = find_repeated_passages(docs, settings).groupBy(*_DOCUMENT)
    passages_by_doc = materialize(
        grouped.agg(sort_array(collect_set(fields)).alias("passages"))
    )
    joined = docs.select(doc_id(), _truncated_variant_hash(), "text").join(
        with_merge_join_hint(passages_by_doc), _DOCUMENT, "left"
    )
    joined = joined.select(
        "doc_id", coalesce("passages", array()).alias("passages"), "text"
    )

    def strip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_strip_passages, split_batches_by_bytes(batches, "text"))

    schema = f"doc_id BIGINT, n_words BIGINT, n_removed_words BIGINT, {joined.drop('doc_id').schema.toNullable().toDDL()}"
    return joined.mapInArrow(strip_batches, schema).withColumn(
        "source_ids", array_distinct("passages.source_id")
    )


def _truncated_variant_hash() -> Column:
    return shiftright(variant(), _PLACE_BITS).alias("variant")


def _materialize_and_free_shuffles(step: DataFrame) -> DataFrame:
    """Materialize an intermediate result and clean up its shuffle files, which are as large as the corpus."""
    materialized = materialize(step)
    clean_up_shuffle_files(step.sparkSession)
    return materialized


def _build_sketches(
    texts: DataFrame,
    select_seeds: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], _Seeds],
) -> DataFrame:
    """Return each document's packed word hashes and the ``seeds`` from ``select_seeds(rows, hashes, bounds)``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words = WordSpans(batch["text"])
            hashes = words.hashes()
            positions, seeds, is_open, recurs = select_seeds(
                batch, hashes, words.bounds
            )
            bounds = np.searchsorted(positions, words.bounds)
            fields = {
                "seed": seeds.view(np.int64),
                "place": (
                    positions - np.repeat(words.bounds[:-1], np.diff(bounds))
                ).astype(np.int32),
                "is_first": find_first_occurrences(positions, seeds, words.bounds)
                == np.arange(len(seeds)),
                "is_open": is_open,
                "recurs": recurs,
            }
            sketch_columns = {
                "words": unflatten((hashes >> 32).astype(WORD_TYPE), words.bounds),
                "seeds": pa.ListArray.from_arrays(
                    bounds, pa.record_batch(fields).to_struct_array()
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _DOCUMENT} | sketch_columns
            ).filter(np.diff(bounds) > 0)

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _select_sparse_seeds(
    settings: PassageConfig,
    rows: pa.RecordBatch,
    hashes: np.ndarray,
    bounds: np.ndarray,
) -> _Seeds:
    positions, seeds = compute_minimizers(
        hashes, bounds, settings.seed_words, settings.window
    )
    first_indices = find_first_occurrences(positions, seeds, bounds)
    recurs = np.bincount(first_indices)[first_indices] > 1
    selected_positions, numbered_seeds = number_repeated_seeds(
        positions, seeds, bounds, settings.window, settings.min_words
    )
    return _Seeds(
        selected_positions,
        numbered_seeds,
        np.ones(len(selected_positions), bool),
        recurs[np.searchsorted(positions, selected_positions)],
    )


def _find_uncertain_seed_positions(chains: DataFrame, sources: DataFrame) -> DataFrame:
    """Collect as ``unsure`` each document's positions of seeds that are ambiguous or occur in an earlier document."""
    ambiguous = sources.filter("is_ambiguous").select(
        col("source_id").alias("doc_id"),
        shiftright("source_spot", _PLACE_BITS).alias("variant"),
        array(col("source_spot").bitwiseAND(_PLACE_MASK)).alias("places"),
    )
    uncertain = chains.select(*ambiguous.columns).unionByName(ambiguous)
    return uncertain.groupBy(*_DOCUMENT).agg(
        F.flatten(collect_list("places")).alias("unsure")
    )


def _join_uncertain_seeds_and_passages(
    texts: DataFrame, uncertain_seeds: DataFrame, aligned: DataFrame
) -> DataFrame:
    """Return the texts that have uncertain seeds, with the ``start``, ``end`` and ``n_edits`` of their passages."""
    passages = aligned.groupBy(*_DOCUMENT).agg(
        collect_set(struct("start", "end", "n_edits")).alias("passages")
    )
    joined = texts.join(
        with_merge_join_hint(
            materialize(uncertain_seeds.join(passages, _DOCUMENT, "left"))
        ),
        _DOCUMENT,
    )
    return joined.select(
        *texts.columns, "unsure", "passages.start", "passages.end", "passages.n_edits"
    )


def _select_unresolved_runs(
    settings: PassageConfig,
    rows: pa.RecordBatch,
    hashes: np.ndarray,
    bounds: np.ndarray,
) -> _Seeds:
    """Select n-grams of ``min_words`` words with an uncertain seed in every window and no exact alignment.

    An n-gram is marked ``is_open`` unless known passages cover all of its words.
    """
    exploded = (elements(rows[name]) for name in ("unsure", "start", "end"))
    uncertain_positions, starts, ends = (
        bounds[row] + position for row, position in exploded
    )
    seed_positions, seeds = compute_minimizers(
        hashes, bounds, settings.seed_words, settings.window
    )
    uncertain_positions = seed_positions[
        np.isin(seed_positions, uncertain_positions)[
            find_first_occurrences(seed_positions, seeds, bounds)
        ]
    ]

    positions, ngram_hashes = compute_minimizers(hashes, bounds, settings.min_words, 1)
    n_windows = settings.min_words - (settings.seed_words + settings.window - 1) + 1
    certain_cumsum = lengths_to_offsets(
        ~in_any_range(
            uncertain_positions - settings.window + 1, uncertain_positions, len(hashes)
        )
    )
    is_exact = elements(rows["n_edits"])[1] == 0
    has_exact_match = in_any_range(
        starts[is_exact], ends[is_exact] - settings.min_words, len(hashes)
    )
    is_unresolved = (
        certain_cumsum[positions + n_windows] == certain_cumsum[positions]
    ) & ~has_exact_match[positions]
    positions = positions[is_unresolved]
    ngram_hashes = ngram_hashes[is_unresolved]

    uncovered_cumsum = lengths_to_offsets(~in_any_range(starts, ends - 1, len(hashes)))
    is_open = (
        uncovered_cumsum[positions + settings.min_words] > uncovered_cumsum[positions]
    )
    return _Seeds(positions, ngram_hashes, is_open, np.zeros(len(ngram_hashes), bool))


def _explode_seeds(sketches: DataFrame) -> DataFrame:
    packed_position = shiftleft("variant", _PLACE_BITS) + col("place")
    return sketches.select("doc_id", "variant", inline("seeds")).withColumn(
        "spot", packed_position
    )


def _find_seed_sources(sketches: DataFrame) -> DataFrame:
    """Return the first occurrence and occurrence count of each seed shared by multiple documents.

    ``is_ambiguous`` is true if the seed repeats within any one document.
    """
    return materialize(
        _explode_seeds(sketches)
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by("spot", when(col("is_first"), col("doc_id"))).alias("source_spot"),
            F.max("doc_id").alias("last_id"),
            count("*").alias("n_spots"),
            bool_or("recurs").alias("is_ambiguous"),
        )
        .filter("source_id < last_id")
        .drop("last_id")
    )


def _build_anchors(sketches: DataFrame, sources: DataFrame) -> DataFrame:
    """Collect the ``anchors`` of each (document, source) pair.

    An anchor packs a shared seed's alignment diagonal into the high bits and its position into the low bits.
    """
    position, source_position = (
        col(name).bitwiseAND(_PLACE_MASK) for name in ("spot", "source_spot")
    )
    return (
        _explode_seeds(sketches)
        .filter("is_open")
        .select("seed", "doc_id", "spot")
        .join(with_merge_join_hint(sources), "seed")
        .filter("source_id < doc_id")
        .withColumns(
            {
                f"{prefix}variant": shiftright(f"{prefix}spot", _PLACE_BITS)
                for prefix in ("", "source_")
            }
        )
        .groupBy(*_PAIR)
        .agg(
            sort_array(
                collect_set(
                    shiftleft(source_position - position, _PLACE_BITS) + position
                )
            ).alias("anchors")
        )
    )


def _build_anchor_chains(anchors: DataFrame, settings: PassageConfig) -> DataFrame:
    """Return one row per ``chain``, with its seed positions (``places``, ``source_places``) in ascending order."""
    schema = f"{', '.join(f'{name} BIGINT' for name in _PAIR)}, places ARRAY<BIGINT>, source_places ARRAY<BIGINT>"

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                batch["anchors"].value_lengths().to_numpy(), _ANCHORS_AT_ONCE
            ):
                yield _chain_pairs(batch[row_slice], settings)

    return anchors.mapInArrow(chain_batches, schema).withColumn(
        "chain", monotonically_increasing_id()
    )


def _chain_pairs(pairs: pa.RecordBatch, settings: PassageConfig) -> pa.RecordBatch:
    """Merge nearby anchors on the same diagonal into matches, then chain the matches of each document pair."""
    pair_indices, anchors = elements(pairs["anchors"])
    positions = anchors & _PLACE_MASK
    source_positions = positions + (anchors >> _PLACE_BITS)
    starts = np.flatnonzero(
        run_start_mask(pair_indices)
        | (np.diff(anchors, prepend=anchors[0]) > settings.window)
    )
    stops = np.append(starts[1:], len(anchors))
    lengths = positions[stops - 1] - positions[starts] + settings.seed_words
    matches = map(
        Match,
        positions[starts].tolist(),
        source_positions[starts].tolist(),
        lengths.tolist(),
    )
    match_entries = zip(
        pair_indices[starts].tolist(),
        matches,
        map(range, starts.tolist(), stops.tolist()),
    )

    chain_indices = []
    for _, pair_entries in itertools.groupby(match_entries, key=lambda entry: entry[0]):
        anchors_by_match = {
            match: anchor_range for _, match, anchor_range in pair_entries
        }
        # A full-length seed is already a passage, and a repeating pattern would add a redundant match per word.
        selected_matches = (
            find_minimum_cover(anchors_by_match)
            if settings.seed_words == settings.min_words
            else list(anchors_by_match)
        )
        for chain in build_chains(selected_matches, settings.seed_words):
            chain_indices.append(
                [anchor for match in chain for anchor in anchors_by_match[match]]
            )
    order = np.concatenate(chain_indices)
    bounds = lengths_to_offsets([len(chain) for chain in chain_indices])
    rows = pairs.select(_PAIR).take(pair_indices[order[bounds[:-1]]])
    rows = rows.append_column(
        "places", pa.ListArray.from_arrays(bounds, positions[order])
    )
    return rows.append_column(
        "source_places", pa.ListArray.from_arrays(bounds, source_positions[order])
    )


def _align_chains(
    chains: DataFrame, sketches: DataFrame, settings: PassageConfig
) -> DataFrame:
    """Fetch the words around each chain from both documents in one join, and align them."""
    margin = settings.margin
    word_bytes = WORD_TYPE.itemsize
    sides = chains.selectExpr(
        "chain",
        "stack(2, false, doc_id, variant, places, true, source_id, source_variant, source_places) "
        "AS (is_source, doc_id, variant, places)",
    ).withColumn("first", expr(f"greatest(places[0] - {margin}, 0)"))
    excerpt = expr(
        f"substring(words, first * {word_bytes} + 1, (array_max(places) + {margin} - first) * {word_bytes})"
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "chain"):
            yield _passages_to_batch(_iter_aligned_passages(batch, settings.min_words))

    return (
        sides.join(with_merge_join_hint(sketches.drop("seeds")), _DOCUMENT)
        .withColumn("words", excerpt)
        .repartition("chain")
        .dropDuplicates(["chain", "is_source"])
        .sortWithinPartitions("chain", "is_source")
        .mapInArrow(align_batches, _PASSAGE_SCHEMA)
    )


def _passages_to_batch(passages: Iterator[tuple[int, ...]]) -> pa.RecordBatch:
    table = np.array(list(passages), np.int64).reshape(-1, len(_PASSAGE))
    return pa.record_batch(list(table.T.copy()), names=_PASSAGE)


def _iter_aligned_passages(
    excerpts: pa.RecordBatch, min_words: int
) -> Iterator[tuple[int, ...]]:
    """Yield each chain's long alignments. Expects two rows per chain: the document's excerpt, then the source's."""
    ids, variants, excerpt_starts = (
        excerpts[name].to_pylist() for name in ("doc_id", "variant", "first")
    )
    words, word_bounds = flatten(excerpts["words"], WORD_TYPE)
    row_indices, positions = elements(excerpts["places"])
    position_bounds = np.searchsorted(row_indices, np.arange(len(excerpts) + 1))

    def get_words_and_anchors(row: int) -> tuple[list[int], list[int]]:
        anchors = (
            positions[position_bounds[row] : position_bounds[row + 1]]
            - excerpt_starts[row]
        )
        return words[word_bounds[row] : word_bounds[row + 1]].tolist(), anchors.tolist()

    for doc_row, source_row in itertools.batched(range(len(excerpts)), 2):
        (text, anchors), (source, source_anchors) = get_words_and_anchors(
            doc_row
        ), get_words_and_anchors(source_row)
        offsets = (
            excerpt_starts[doc_row],
            excerpt_starts[doc_row],
            excerpt_starts[source_row],
            excerpt_starts[source_row],
            0,
        )
        for alignment in find_long_alignments(
            text, source, list(zip(anchors, source_anchors)), min_words
        ):
            yield ids[doc_row], variants[doc_row], ids[source_row], *map(
                operator.add, alignment, offsets
            )


def _merge_passage_spans(passages: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent passages into intervals, collected as ``stretches``."""
    doc_window = Window.partitionBy(*_DOCUMENT).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("follows_gap", col("start") > previous_max_end)
        .withColumn("stretch", count_if("follows_gap").over(doc_window))
        .groupBy(*_DOCUMENT, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT)
        .agg(collect_list(struct("start", "end")).alias("stretches"))
    )


def _find_multi_source_occurrences(
    sketches: DataFrame,
    sources: DataFrame,
    known_passages: DataFrame,
    settings: PassageConfig,
) -> DataFrame:
    """Return the occurrences of seeds with multiple possible sources.

    ``seeks`` flags occurrences that still need a source because nearby words are uncovered.
    """
    multi_source_seeds = sources.filter("n_spots > 2").select("seed", "source_id")
    occurrences = _materialize_and_free_shuffles(
        sketches.selectExpr(
            *_DOCUMENT,
            f"length(words) div {WORD_TYPE.itemsize} AS n_words",
            "inline(seeds)",
        )
        .join(with_merge_join_hint(multi_source_seeds), "seed")
        .select("seed", *_DOCUMENT, "place", "n_words", "source_id")
    )
    has_uncovered_words = expr(
        f"first < known_start OR known_end < least(place + {settings.margin}, n_words)"
    )
    return (
        occurrences.join(
            with_merge_join_hint(_merge_passage_spans(known_passages)),
            _DOCUMENT,
            "left",
        )
        .withColumn("first", expr(f"greatest(place - {settings.margin}, 0)"))
        .withColumn(
            "known",
            expr(
                "get(filter(stretches, own -> own.start <= place AND place < own.end), 0)"
            ),
        )
        .withColumns(
            {
                f"known_{boundary}": coalesce(f"known.{boundary}", "place")
                for boundary in ("start", "end")
            }
        )
        .withColumn("seeks", expr("source_id < doc_id") & has_uncovered_words)
        .select("seed", *_DOCUMENT, *_SPOT)
        .distinct()
    )


def _align_with_all_candidates(
    occurrences: DataFrame, sketches: DataFrame, settings: PassageConfig
) -> DataFrame:
    """Align each occurrence that needs a source with all others of the same seed, and return the new passages.

    The excerpts can be many times larger than the corpus, so they are shuffled and aligned in chunks.
    """
    n_words = (
        sketches.select(F.sum(length("words"))).first()[0] or 0
    ) // WORD_TYPE.itemsize

    def estimate_chunk_count(n_excerpts: int) -> int:
        return 1 + n_excerpts * 2 * settings.margin // max(
            2 * n_words, _LEAST_PORTION_WORDS
        )

    candidates, tile_metrics = _build_candidate_documents(occurrences, sketches)
    n_excerpts = tile_metrics["n_excerpts"] - tile_metrics["n_crowded_excerpts"]
    if tile_metrics["n_crowded_spots"]:
        hot_seed_docs, regular_docs = (
            candidates.withColumn(
                "spots",
                expr(
                    f"filter(spots, spot -> spot.n_rows {comparison} {_CROWDED_ROWS})"
                ),
            )
            for comparison in (">", "<=")
        )
        hot_seed_docs = hot_seed_docs.filter("size(spots) > 0")
        filtered_occurrences = _filter_candidate_occurrences(
            hot_seed_docs,
            estimate_chunk_count(tile_metrics["n_crowded_spots"] * _WORDS_PER_RUN),
            settings,
        )
        filtered_docs, tile_metrics = _build_candidate_documents(
            filtered_occurrences, hot_seed_docs
        )
        candidates, n_excerpts = (
            regular_docs.unionByName(filtered_docs),
            n_excerpts + tile_metrics["n_excerpts"],
        )
    n_chunks = estimate_chunk_count(n_excerpts)

    def align_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tiles = Excerpts(
                batch, settings.margin, settings.min_words, settings.seed_words
            )
            yield _passages_to_batch(tiles.new_passages())

    chunks = (
        _tiles(candidates, chunk_index, n_chunks, settings.margin)
        for chunk_index in range(n_chunks)
    )
    aligned_chunks = [
        _materialize_and_free_shuffles(tiles.mapInArrow(align_tiles, _PASSAGE_SCHEMA))
        for tiles in chunks
    ]
    return (
        reduce(DataFrame.unionByName, aligned_chunks)
        .groupBy(*_DOCUMENT)
        .applyInArrow(_select_covering_passages, _PASSAGE_SCHEMA)
    )


def _build_candidate_documents(
    occurrences: DataFrame, sketches: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the candidate documents and size metrics for their tile grids.

    Each document has its ``words`` and its seed occurrences (``spots``), annotated with the seed's grid dimensions.
    """
    n_excerpts = "n_holders * n_rows + n_seekers * n_columns"
    is_hot_seed = f"n_rows > {_CROWDED_ROWS}"
    grid_sizes, tile_metrics = materialize_with_metrics(
        occurrences.groupBy("seed")
        .agg(count("*").alias("n_holders"), count_if("seeks").alias("n_seekers"))
        .filter("n_seekers > 0")
        .withColumn("n_columns", ceil(col("n_holders") / TILE_EXCERPTS))
        .withColumn("n_rows", ceil(col("n_seekers") / TILE_EXCERPTS)),
        n_excerpts=expr(f"coalesce(sum({n_excerpts}), 0)"),
        n_crowded_excerpts=expr(
            f"coalesce(sum(if({is_hot_seed}, {n_excerpts}, 0)), 0)"
        ),
        n_crowded_spots=expr(f"coalesce(sum(if({is_hot_seed}, n_holders, 0)), 0)"),
    )
    occurrence_list = collect_list(struct("seed", "n_rows", "n_columns", *_SPOT)).alias(
        "spots"
    )
    occurrences_by_doc = materialize(
        occurrences.join(with_merge_join_hint(grid_sizes), "seed")
        .groupBy(*_DOCUMENT)
        .agg(occurrence_list)
    )
    candidates = (
        sketches.select(*_DOCUMENT, "words")
        .join(with_merge_join_hint(occurrences_by_doc), _DOCUMENT)
        .dropDuplicates(_DOCUMENT)
    )
    return _materialize_and_free_shuffles(candidates), tile_metrics


def _filter_candidate_occurrences(
    holders: DataFrame, n_portions: int, settings: PassageConfig
) -> DataFrame:
    """Keep the seed occurrences that could belong to a new passage, as either the duplicate or its source.

    A passage starts and ends with an n-gram that both texts contain near the seed. It is therefore bounded by the
    outermost n-grams that the duplicate shares with any earlier candidate, and the source with any later one.
    """
    ngram_size = min_end_match_words(settings.seed_words)
    occurrence_id = xxhash64("seed", *_DOCUMENT, "place").alias("spot")
    occurrences = holders.select(*_DOCUMENT, "words", inline("spots")).select(
        "*", occurrence_id
    )
    excerpts = occurrences.select(
        "spot", "seed", "doc_id", "first", _excerpt_column(settings.margin)
    )

    def compute_shared_spans(portion: int) -> DataFrame:
        def extract_chunk_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "words"):
                ngram_batch = hash_runs_near_seeds(batch, ngram_size)
                yield ngram_batch.filter(
                    ngram_batch["run"].to_numpy() % n_portions == portion
                )

        ngrams = excerpts.mapInArrow(
            extract_chunk_ngrams, "spot BIGINT, doc_id BIGINT, start BIGINT, run BIGINT"
        )
        doc_id_ranges = ngrams.groupBy("run").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        return _materialize_and_free_shuffles(
            ngrams.join(
                with_merge_join_hint(
                    _materialize_and_free_shuffles(
                        doc_id_ranges.filter("first_id < last_id")
                    )
                ),
                "run",
            )
            .groupBy("spot")
            .agg(
                expr("min(if(first_id < doc_id, start, NULL)) AS start"),
                expr(f"max(if(first_id < doc_id, start, NULL)) + {ngram_size} AS end"),
                expr("min(if(doc_id < last_id, start, NULL)) AS source_start"),
                expr(
                    f"max(if(doc_id < last_id, start, NULL)) + {ngram_size} AS source_end"
                ),
            )
        )

    boundary_aggs = {
        "start": F.min,
        "end": F.max,
        "source_start": F.min,
        "source_end": F.max,
    }
    spans = reduce(DataFrame.unionByName, map(compute_shared_spans, range(n_portions)))
    spans = spans.groupBy("spot").agg(
        *(
            agg_fn(boundary).alias(boundary)
            for boundary, agg_fn in boundary_aggs.items()
        )
    )
    can_extend_coverage = expr(
        f"end - start >= {settings.min_words} AND (start < known_start OR known_end < end)"
    )
    # The source must contain enough matching words to offset the cost of all edits.
    min_matches = settings.min_words * EDIT_COST // (EDIT_COST + 1)
    return _materialize_and_free_shuffles(
        occurrences.join(with_merge_join_hint(spans), "spot")
        .withColumn("seeks", col("seeks") & coalesce(can_extend_coverage, lit(False)))
        .filter(f"seeks OR source_end - source_start >= {min_matches}")
        .select("seed", *_DOCUMENT, *_SPOT)
    )


def _excerpt_column(margin: int) -> Column:
    word_bytes = WORD_TYPE.itemsize
    return expr(
        f"substring(words, first * {word_bytes} + 1, (place + {margin} - first) * {word_bytes}) AS words"
    )


def _tiles(holders: DataFrame, portion: int, n_portions: int, margin: int) -> DataFrame:
    """Return the excerpts for one chunk of tiles, partitioned by tile.

    Each occurrence is replicated across one column of its seed's grid, and across one row if it needs a source.
    """
    return (
        holders.select(*_DOCUMENT, "words", inline("spots"))
        .withColumn("seeks", explode(array_distinct(array(lit(False), "seeks"))))
        .withColumn(
            "own",
            expr(
                "pmod(xxhash64(doc_id, variant, place), if(seeks, n_rows, n_columns))"
            ),
        )
        .withColumn(
            "other", explode(expr("sequence(0, if(seeks, n_columns, n_rows) - 1)"))
        )
        .withColumn(
            "tile",
            expr("if(seeks, xxhash64(seed, own, other), xxhash64(seed, other, own))"),
        )
        .filter(pmod("tile", lit(n_portions)) == portion)
        .select("tile", *_DOCUMENT, *_SPOT, _excerpt_column(margin))
        .repartition("tile")
        .sortWithinPartitions("tile", "seeks", *_DOCUMENT, "place")
    )


def _select_covering_passages(passages: pa.Table) -> pa.Table:
    passages = passages.sort_by([(name, "ascending") for name in _PASSAGE])
    spans = enumerate(zip(passages["start"].to_pylist(), passages["end"].to_pylist()))
    return passages.take(
        [
            row
            for _, row, _ in find_minimum_cover(
                Match(start, row, end - start) for row, (start, end) in spans
            )
        ]
    )


def _strip_passages(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = WordSpans(rows["text"])
    texts = rows["text"].to_pylist()
    n_removed = np.zeros(len(rows), np.int64)
    passages = rows["passages"].to_pylist()
    for row in (row for row, row_passages in enumerate(passages) if row_passages):
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        # Each word is removed together with its trailing whitespace.
        boundaries = np.append(words.starts[word_slice], words.offsets[row + 1] - 1)
        segments = [words.data[words.offsets[row] : boundaries[0]]]
        cursor = 0
        for passage in passages[row]:
            start = max(passage["start"], cursor)
            end = max(passage["end"], cursor)
            segments.append(words.data[boundaries[cursor] : boundaries[start]])
            n_removed[row] += end - start
            cursor = end
        texts[row] = b"".join(
            [*segments, words.data[boundaries[cursor] : boundaries[-1]]]
        ).decode()
    columns = [
        rows["doc_id"],
        words.per_text,
        n_removed,
        rows["passages"],
        pa.array(texts, pa.string()),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "n_words", "n_removed_words", "passages", "text"]
    )
