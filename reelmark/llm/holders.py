"""Seed-and-extend alignment of a query excerpt against every earlier source that contains the same seed.

Most sources of a frequent seed share only one line with the query. Three prefilters skip aligning them,
without discarding any source that would remove additional words:

- An alignment ends at its maximum score, so both ends have more consecutive matches than the edit cost.
- Its length is bounded by assuming that every word the source has at a similar offset is a match.
- It cannot cross a gap that costs more than the X-drop threshold. This check is vectorized over sources.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmark.functions.hashing import splitmix64_hash
from reelmark.llm.arrays import run_start_mask, expand_segment_indices, flatten
from reelmark.llm.chaining import (
    X_DROP_THRESHOLD,
    EDIT_COST,
    Alignment,
    find_long_alignments,
)

# Words are compared by hash, which must be wide enough to avoid collisions across all excerpts of one seed.
WORD_TYPE = np.dtype("<u4")

# An index entry packs a word n-gram hash into the high bits and its source row into the low bits.
_ROW_MASK = np.uint64((1 << 24) - 1)

# A query with more n-gram hits than this processes its sources in growing batches, since the first often cover
# everything. Below the initial batch size, aligning directly is faster than running the gap filter.
_SMALL_RUN_COUNT = 1_024
_INITIAL_HOLDER_COUNT = 24


class _SharedRuns(NamedTuple):
    """N-gram hits: source ``holders[i]`` has the query n-gram at ``places[i]``. Excludes ``start`` to ``end``."""

    holders: np.ndarray
    places: np.ndarray
    start: int
    end: int


def min_end_match_words(seed_words: int) -> int:
    """Return the minimum number of consecutive matching words at each end of a seeded alignment."""
    return min(EDIT_COST + 1, seed_words)


def hash_runs_near_seeds(excerpts: pa.RecordBatch, ngram_size: int) -> pa.RecordBatch:
    """Return ``spot``, ``doc_id``, ``start`` and a ``run`` hash, salted with ``seed``, for every word n-gram."""
    words, offsets = flatten(excerpts["words"], WORD_TYPE)
    row_idx, word_idx = expand_segment_indices(
        np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    )
    hashes = excerpts["seed"].to_numpy().view(np.uint64)[row_idx]
    positions = offsets[row_idx] + word_idx
    for i, factor in enumerate(splitmix64_hash(np.arange(1, ngram_size + 1)) | 1):
        hashes += words[positions + i] * factor
    key_columns = {
        name: excerpts[name].to_numpy()[row_idx] for name in ("spot", "doc_id")
    }
    starts = excerpts["first"].to_numpy()[row_idx] + word_idx
    return pa.record_batch(
        key_columns | {"start": starts, "run": hashes.view(np.int64)}
    )


class Excerpts:
    """Context windows of ``words`` that start at ``first`` and extend up to ``margin`` around a seed at ``place``.

    Rows must be sorted by ``tile``, ``seeks`` and ``doc_id``. Rows with ``seeks`` set are queries, whose words from
    ``known_start`` to ``known_end`` are already marked for removal. The other rows are candidate sources.
    """

    def __init__(
        self, batch: pa.RecordBatch, margin: int, min_words: int, seed_words: int
    ) -> None:
        self._rows = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
            if name != "words"
        }
        self._margin = margin
        self._min_words = min_words
        self._run_words = min_end_match_words(seed_words)
        self._origins = self._rows["place"] - margin
        words, offsets = flatten(batch["words"], WORD_TYPE)
        self._starts = self._rows["first"] - self._origins
        self._ends = self._starts + np.diff(offsets)
        row_idx, word_idx = expand_segment_indices(np.diff(offsets))
        # Dictionary-encode the words. Sources are padded with the first unused id and queries with the second.
        encoded = pa.array(words).dictionary_encode()
        pad_id = len(encoded.dictionary)
        self._words = np.repeat(
            pad_id + self._rows["seeks"].astype(np.uint32)[:, None], 2 * margin, axis=1
        )
        self._words[row_idx, self._starts[row_idx] + word_idx] = (
            encoded.indices.to_numpy()
        )
        self._codes = np.zeros(pad_id + 2, np.intp)
        self._factors = splitmix64_hash(np.arange(1, self._run_words + 1)) | 1

    def new_passages(self) -> Iterator[tuple[int, ...]]:
        """Yield ``doc_id``, ``variant``, ``source_id`` and alignment for each passage that extends the known span."""
        doc_ids = self._rows["doc_id"]
        variants = self._rows["variant"]
        for tile in np.split(
            np.arange(len(doc_ids)),
            np.flatnonzero(run_start_mask(self._rows["tile"]))[1:],
        ):
            queries, sources = (
                tile[self._rows["seeks"][tile] == is_query]
                for is_query in (True, False)
            )
            if not len(sources):
                continue
            index = np.sort(
                self._runs(sources) | sources.astype(np.uint64)[:, None], axis=None
            )
            index = index[run_start_mask(index)]
            stops = sources[0] + np.searchsorted(doc_ids[sources], doc_ids[queries])
            for query, hashes, stop in zip(queries, self._runs(queries), stops):
                for source, alignment in self._aligned(
                    query, hashes, index, range(sources[0], stop)
                ):
                    yield doc_ids[query], variants[query], doc_ids[source], *alignment

    def _runs(self, rows: np.ndarray) -> np.ndarray:
        words = self._words[rows].astype(np.uint64)
        n_ngrams = 2 * self._margin - self._run_words + 1
        return (
            sum(
                words[:, i : i + n_ngrams] * factor
                for i, factor in enumerate(self._factors)
            )
            & ~_ROW_MASK
        )

    def _aligned(
        self, query: int, hashes: np.ndarray, index: np.ndarray, sources: range
    ) -> Iterator[tuple[int, Alignment]]:
        """Yield long alignments that add words beyond the known span and the alignments from earlier sources."""
        start, end = (
            int(self._rows[name][query]) for name in ("known_start", "known_end")
        )
        origin = self._origins[query]
        batch_size = _INITIAL_HOLDER_COUNT
        while sources:
            hits, sources = self._sharing_a_run(
                hashes, index, sources, batch_size, start - origin, end - origin
            )
            batch_size *= 16
            for source, min_start, max_end in (
                self._hopeful(query, hits) if len(hits.holders) else ()
            ):
                if min_start < start or max_end > end:
                    (words, offset, anchor), (src_words, src_offset, src_anchor) = map(
                        self._text, (query, source)
                    )
                    for alignment in find_long_alignments(
                        words, src_words, [(anchor, src_anchor)], self._min_words
                    ):
                        alignment = Alignment(
                            *np.add(
                                alignment, (offset, offset, src_offset, src_offset, 0)
                            ).tolist()
                        )
                        if alignment.start < start or alignment.end > end:
                            start = min(start, alignment.start)
                            end = max(end, alignment.end)
                            yield source, alignment

    def _sharing_a_run(
        self,
        hashes: np.ndarray,
        index: np.ndarray,
        sources: range,
        batch_size: int,
        start: int,
        end: int,
    ) -> tuple[_SharedRuns, range]:
        """Probe the next batch of sources. Return the hits that could end a new passage, and the remaining sources."""
        if start == end:
            # No passage fits in fewer than min_words words, so the most frequent window that short can be skipped.
            hit_counts = index.searchsorted(hashes | _ROW_MASK) - index.searchsorted(
                hashes
            )
            start = np.convolve(
                hit_counts, np.ones(max(self._min_words - self._run_words, 1)), "valid"
            ).argmax()
            end = start + self._min_words - 1
        positions = np.arange(len(hashes))
        uncovered = positions[(positions < start) | (positions + self._run_words > end)]
        lows, highs = (
            index.searchsorted(hashes[uncovered] | row)
            for row in (sources.start, sources.stop)
        )
        if (highs - lows).sum() > _SMALL_RUN_COUNT:
            highs = index.searchsorted(hashes[uncovered] | sources[:batch_size].stop)
        else:
            batch_size = len(sources)
        ngram_idx, hit_idx = expand_segment_indices(highs - lows)
        matched_sources = (index[lows[ngram_idx] + hit_idx] & _ROW_MASK).astype(np.intp)
        return (
            _SharedRuns(matched_sources, uncovered[ngram_idx], start, end),
            sources[batch_size:],
        )

    def _hopeful(self, query: int, hits: _SharedRuns) -> list[list[int]]:
        """Return each source that passes the prefilters, with the minimum start and maximum end of its passage."""
        min_row = hits.holders.min()
        has_hit = np.bincount(hits.holders - min_row) > 0
        sources = min_row + np.flatnonzero(has_hit)
        source_idx = (np.cumsum(has_hit) - 1)[hits.holders - min_row]
        words = self._words[query]
        src_words = self._words[sources]
        sides = slice(self._margin - 1, None, -1), slice(self._margin, None)
        left, right = (
            self._furthest_reach(words[side], src_words[:, side]) for side in sides
        )
        for side, extension, covered in zip(
            sides, (left, right), (self._margin - hits.start, hits.end - self._margin)
        ):
            rows = np.flatnonzero(
                (extension > covered) & (left + right >= self._min_words)
            )
            if len(rows) > _INITIAL_HOLDER_COUNT:
                extension[rows] = np.minimum(
                    extension[rows],
                    _max_gapped_extension(words[side], src_words[rows, side]),
                )

        starts = self._margin - left
        ends = self._margin + right
        in_range = (starts[source_idx] <= hits.places) & (
            hits.places + self._run_words <= ends[source_idx]
        )
        min_starts = np.maximum(starts, hits.start)
        max_ends = np.minimum(ends, hits.end)
        np.minimum.at(min_starts, source_idx[in_range], hits.places[in_range])
        np.maximum.at(
            max_ends, source_idx[in_range], hits.places[in_range] + self._run_words
        )
        bounds = np.column_stack(
            [
                sources,
                self._origins[query] + min_starts,
                self._origins[query] + max_ends,
            ]
        )
        return bounds[max_ends - min_starts >= self._min_words].tolist()

    def _text(self, row: int) -> tuple[list[int], int, int]:
        offset = int(self._rows["first"][row])
        words = self._words[row, self._starts[row] : self._ends[row]].tolist()
        return words, offset, int(self._rows["place"][row]) - offset

    def _furthest_reach(self, words: np.ndarray, src_words: np.ndarray) -> np.ndarray:
        """Return, per source, an upper bound on the query ``words`` covered by an alignment from the start of both."""
        positions = np.arange(len(words), dtype=np.int32)
        self._codes[words] = positions + 1
        codes = self._codes[words]
        cells = (
            self._codes[src_words]
            + (len(words) + 1) * np.arange(len(src_words))[:, None]
        )
        self._codes[words] = 0

        def reduce_positions(reducer: np.ufunc, fill_value: int) -> np.ndarray:
            reduced = np.full((len(src_words), len(words) + 1), fill_value, np.int32)
            reducer.at(
                reduced.ravel(), cells.ravel(), np.tile(positions, len(src_words))
            )
            return reduced[:, codes]

        # The score of the preceding words limits how many edits can shift a match off the diagonal.
        max_shifts = (positions + X_DROP_THRESHOLD) // EDIT_COST
        limits = np.iinfo(np.int32)
        may_match = reduce_positions(np.minimum, limits.max) <= positions + max_shifts
        may_match &= reduce_positions(np.maximum, limits.min) >= positions - max_shifts
        scores = np.zeros((len(src_words), len(words) + 1), np.int32)
        np.cumsum(np.where(may_match, 1, -EDIT_COST), axis=1, out=scores[:, 1:])
        active = np.logical_and.accumulate(
            scores >= np.maximum.accumulate(scores, axis=1) - X_DROP_THRESHOLD, axis=1
        )
        return (scores * active).argmax(axis=1)


def _max_gapped_extension(words: np.ndarray, src_words: np.ndarray) -> np.ndarray:
    """Return, per source, the longest gapped extension, in query ``words``, that sets a new best score.

    ``slack`` has one row per diagonal with the remaining X-drop budget; a negative value means it has terminated.
    """
    band = (len(words) + X_DROP_THRESHOLD) // EDIT_COST
    padded = np.full(
        (len(words) + 2 * band, len(src_words)),
        np.iinfo(src_words.dtype).max,
        src_words.dtype,
    )
    padded[band:-band] = src_words.T
    slack = np.full((2 * band + 1, len(src_words)), -1, np.int8)
    extension = np.zeros(len(src_words), np.intp)
    slack[band] = X_DROP_THRESHOLD
    gap_lengths = [
        1 << bit for bit in range((X_DROP_THRESHOLD // EDIT_COST).bit_length())
    ]
    for i, word in enumerate(words):
        for gap in gap_lengths:
            np.maximum(slack[gap:], slack[:-gap] - gap * EDIT_COST, out=slack[gap:])
        after_edit = slack - EDIT_COST
        matches = (padded[i : i + len(slack)] == word) & (slack >= 0)
        slack = after_edit + matches.view(np.int8) * (EDIT_COST + 1)
        np.maximum(slack[:-1], after_edit[1:], out=slack[:-1])
        best = slack.max(axis=0)
        if best.max() < 0:
            break
        extension[best > X_DROP_THRESHOLD] = i + 1
        slack.clip(np.int8(-1), np.int8(X_DROP_THRESHOLD), out=slack)
    return extension
