"""Collinear chaining of the seeds that two texts share, and word alignment along a chain."""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Penalty per word skipped in either text between two matches of a chain. A matching word scores 1.
GAP_COST = 0.25

# Penalty per edit in an alignment, so a passage has at least four matching words for each edit.
EDIT_COST = 4

# Extension stops once the score drops this far below its best, which takes six consecutive edits.
X_DROP_THRESHOLD = 20


class Match(NamedTuple):
    """A span of ``length`` words that begins and ends with seeds on the same diagonal of two texts."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Half-open spans of two texts that differ by ``n_edits`` word substitutions, insertions or deletions."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int) -> None:
        self._tree: list[tuple[float, int]] = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Store ``entry`` at the zero-based ``index`` unless the existing entry is greater."""
        node = index + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], entry)
            node += node & -node

    def best_of_first(self, prefix_length: int) -> tuple[float, int]:
        """Return the maximum of the first ``prefix_length`` entries, or ``(-inf, -1)`` if none is set."""
        best = self._tree[0]
        while prefix_length:
            best = max(best, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return best


def build_chains(matches: Sequence[Match], seed_words: int) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains, yielding the highest-scoring first.

    A match may follow any match whose last seed starts before it in both texts. The gap cost is linear, so
    the best predecessor is a prefix maximum over source positions during a sweep of the text (Abouelhoda and
    Ohlebusch, 2005).
    """
    matches = sorted(matches)
    last_seeds = [
        (start + length - seed_words, source + length - seed_words)
        for start, source, length in matches
    ]
    source_positions = sorted({source for _, source in last_seeds})
    pending = sorted(range(len(matches)), key=last_seeds.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(source_positions))
    scores = []
    predecessors = []
    for start, source_start, length in matches:
        while last_seeds[pending[-1]][0] < start:
            index = pending.pop()
            gap_offset = GAP_COST * (sum(last_seeds[index]) + 2 * seed_words)
            tree.offer(
                bisect.bisect_left(source_positions, last_seeds[index][1]),
                (scores[index] + gap_offset, index),
            )
        prefix_max, index = tree.best_of_first(
            bisect.bisect_left(source_positions, source_start)
        )
        predecessor_score = prefix_max - GAP_COST * (start + source_start)
        scores.append(length + max(predecessor_score, 0))
        predecessors.append(index if predecessor_score > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_minimum_cover(matches: Iterable[Match]) -> list[Match]:
    """Return the smallest subset of ``matches`` that covers the same words of the text."""
    cover: list[Match] = []
    covered_end = previous_end = -1
    for match in sorted(matches):
        if match.start + match.length > covered_end:
            if cover and match.start <= max(previous_end, cover[-1].start):
                cover.pop()
            else:
                previous_end = covered_end
            cover.append(match)
            covered_end = match.start + match.length
    return cover


def find_long_alignments(
    words: list[int],
    source: list[int],
    anchors: Sequence[tuple[int, int]],
    min_words: int,
) -> list[Alignment]:
    """Return a chain's alignments of at least ``min_words`` words, covering every anchored exact run that long."""
    found: list[Alignment] = []
    for new in itertools.chain(
        align(words, source, anchors), _find_exact_runs(words, source, anchors)
    ):
        if new.end - new.start >= min_words and not any(
            old.start <= new.start and new.end <= old.end for old in found
        ):
            found.append(new)
    return found


def _find_exact_runs(
    words: list[int], source: list[int], anchors: Iterable[tuple[int, int]]
) -> Iterator[Alignment]:
    """Yield the maximal exact match around each anchor, which the best alignment may diverge from or truncate."""
    end, last_diagonal = 0, None
    for pos, source_pos in anchors:
        diagonal = source_pos - pos
        if pos >= end or diagonal != last_diagonal:
            start = end = pos
            min_start = max(0, -diagonal)
            max_end = min(len(words), len(source) - diagonal)
            last_diagonal = diagonal
            while (
                start > min_start and words[start - 1] == source[start - 1 + diagonal]
            ):
                start -= 1
            while end < max_end and words[end] == source[end + diagonal]:
                end += 1
            yield Alignment(start, end, start + diagonal, end + diagonal, 0)


def align(
    words: list[int], source: list[int], anchors: Iterable[tuple[int, int]]
) -> Iterator[Alignment]:
    """Align two texts along a chain's anchors. When an alignment ends, restart at the next uncovered anchor."""
    covered_end = 0
    for pos, source_pos in anchors:
        if pos >= covered_end:
            n_left, source_left, edits_left = _extend_alignment(
                words, source, pos - 1, source_pos - 1, -1, pos - covered_end
            )
            n_right, source_right, edits_right = _extend_alignment(
                words, source, pos, source_pos, 1, len(words) - pos
            )
            covered_end = pos + n_right
            yield Alignment(
                pos - n_left,
                covered_end,
                source_pos - source_left,
                source_pos + source_right,
                edits_left + edits_right,
            )


def _extend_alignment(
    words: list[int],
    source: list[int],
    pos: int,
    source_pos: int,
    step: int,
    max_words: int,
) -> tuple[int, int, int]:
    """Return the text length, source length and edit count of the best X-drop extension in direction ``step``.

    For each edit count, only the furthest-reaching point on each diagonal is kept (Zhang et al., 2000).
    """
    max_source_words = len(source) - source_pos if step > 0 else source_pos + 1
    best_score, best, n_edits = 0, (0, 0, 0), 0
    frontier = {0: (0, 0)}
    while frontier:
        next_frontier: dict[int, tuple[int, int]] = {}
        for diagonal, (start, score) in frontier.items():
            end = start
            limit = min(max_words, max_source_words - diagonal)
            while (
                end < limit
                and words[pos + step * end]
                == source[source_pos + step * (end + diagonal)]
            ):
                end += 1
            score += end - start
            if score > best_score:
                best_score = score
                best = (end, end + diagonal, n_edits)
            if score - EDIT_COST >= best_score - X_DROP_THRESHOLD:
                for new_diag, offset in (
                    (diagonal, end + 1),
                    (diagonal - 1, end + 1),
                    (diagonal + 1, end),
                ):
                    if offset <= min(max_words, max_source_words - new_diag):
                        next_frontier[new_diag] = max(
                            next_frontier.get(new_diag, (-1, 0)),
                            (offset, score - EDIT_COST),
                        )
        frontier, n_edits = next_frontier, n_edits + 1
    return best
