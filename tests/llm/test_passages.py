"""Tests for passage deduplication against exhaustive n-gram matching, and for chaining against a quadratic DP."""

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from reelmark.llm import holders as holder_search
from reelmark.llm import passages, queries
from reelmark.llm.chaining import (
    GAP_COST,
    Alignment,
    Match,
    align,
    build_chains,
    find_minimum_cover,
    find_long_alignments,
)
from reelmark.llm.passages import PassageConfig, remove_repeated_passages
from reelmark.llm.seeds import compute_minimizers, number_repeated_seeds
from reelmark.llm.words import WordSpans
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, split, generate_words


def gap_cost(before: Match, after: Match) -> float:
    return GAP_COST * (
        after.start
        + after.source_start
        - before.start
        - before.source_start
        - 2 * before.length
    )


def can_follow(before: Match, after: Match) -> bool:
    return (
        min(after.start - before.start, after.source_start - before.source_start)
        > before.length - 8
    )


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_is_optimal_and_chains_partition_matches(seed):
    rng = random.Random(seed)
    matches = sorted(
        {
            Match(rng.randrange(300), rng.randrange(300), rng.randint(8, 30))
            for _ in range(60)
        }
    )
    scores: dict[Match, float] = {}
    for match in matches:
        candidate_scores = [
            score - gap_cost(prev, match)
            for prev, score in scores.items()
            if can_follow(prev, match)
        ]
        scores[match] = match.length + max([0, *candidate_scores])
    chains = list(build_chains(matches, 8))
    assert sorted(sum(chains, [])) == matches and all(
        all(map(can_follow, chain, chain[1:])) for chain in chains
    )
    assert sum(match.length for match in chains[0]) - sum(
        map(gap_cost, chains[0], chains[0][1:])
    ) == max(scores.values())


def test_alignment_spans_small_edits_and_resumes_after_large_gap():
    source = list(range(200))
    text = [
        -1,
        -2,
        *source[10:40],
        -3,
        *source[41:60],
        *source[62:90],
        -4,
        *source[90:120],
        *[-5] * 30,
        *source[120:],
    ]
    assert list(align(text, source, [(20, 28), (100, 109), (150, 129)])) == [
        Alignment(2, 111, 10, 120, 4),
        Alignment(141, 221, 120, 200, 0),
    ]


def test_exact_match_is_not_truncated_by_overlapping_previous_alignment():
    source = [*range(100), *range(-50, 0), *range(70, 130)]
    assert find_long_alignments(
        list(range(130)), source, [(10, 10), (110, 190)], 50
    ) == [
        Alignment(0, 100, 0, 100, 0),
        Alignment(70, 130, 150, 210, 0),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_minimum_cover_is_complete_and_has_no_redundant_matches(seed):
    def get_coverage(subset: list[Match]) -> set[int]:
        return {
            match.start + offset for match in subset for offset in range(match.length)
        }

    rng = random.Random(seed)
    matches = [Match(rng.randrange(300), i, rng.randint(8, 30)) for i in range(60)]
    cover = find_minimum_cover(matches)
    assert get_coverage(cover) == get_coverage(matches)
    assert all(
        get_coverage([match for match in cover if match != omitted])
        < get_coverage(cover)
        for omitted in cover
    )


@pytest.fixture(scope="module")
def planted(spark) -> tuple[dict, list]:
    rng = random.Random(1)
    shared, longer, short, phrase, fragmented = (
        generate_words(rng, n_words, "bb") for n_words in (50, 300, 49, 7, 50)
    )
    edited = [
        word if pos % 30 != 29 else "edited" for pos, word in enumerate(longer[:-1])
    ]

    def make_filler() -> list[str]:
        return [f"w{rng.getrandbits(40)}" for _ in range(40)]

    texts = {
        1: [*make_filler(), *shared, *make_filler(), *longer, *make_filler(), *short],
        2: [*make_filler(), *shared, *make_filler(), *shared],
        3: [*make_filler(), *edited[:100], *edited[102:], *make_filler()],
        4: [*short, *make_filler()],
        5: [*longer[200:], *make_filler(), *longer[:100]],
        6: [*make_filler(), *phrase * 40, *["echo"] * 500],
        7: [*phrase * 40, *make_filler(), *["echo"] * 500],
        8: [*fragmented[:49], *make_filler(), *fragmented[1:]],
        9: [*make_filler(), *fragmented],
        10: [*fragmented, *make_filler()],
        **{
            doc_id: [*make_filler(), *shared, *make_filler()]
            for doc_id in range(100, 400)
        },
    }
    rows = [
        *(
            (doc_id, (" ", "\n\t")[doc_id % 2].join(text))
            for doc_id, text in texts.items()
        ),
        *make_edge_case_rows(),
    ]
    return (
        texts,
        remove_repeated_passages(documents(spark, [*rows[:2], *rows])).collect(),
    )


def test_keeps_passages_only_in_earliest_document(planted):
    texts, rows = planted
    assert len(rows) == len(texts) + len(make_edge_case_rows()) + 2
    spans = {
        row.doc_id: [passage[:3] for passage in row.passages]
        for row in rows
        if row.doc_id in texts
    }
    assert spans == {
        1: [],
        2: [(40, 90, 1), (130, 180, 1)],
        3: [(40, 337, 1)],
        4: [],
        5: [(0, 100, 1), (140, 240, 1)],
        6: [],
        7: [(0, 280, 6), (320, 820, 6)],
        8: [],
        9: [],
        10: [(0, 50, 9)],
        **dict.fromkeys(range(100, 400), [(40, 90, 1)]),
    }
    for row in (row for row in rows if row.doc_id in texts):
        removed = {
            pos for start, end, _ in spans[row.doc_id] for pos in range(start, end)
        }
        assert (row.n_words, row.n_removed_words) == (
            len(texts[row.doc_id]),
            len(removed),
        )
        assert split(row.text) == [
            word for pos, word in enumerate(texts[row.doc_id]) if pos not in removed
        ]


def test_edge_case_rows_are_unchanged(planted):
    texts, rows = planted
    expected = [
        (row[0], len(split(row[1])), 0, [], row[1], []) for row in make_edge_case_rows()
    ]
    assert_same_rows([row for row in rows if row.doc_id not in texts], expected)


def test_rejects_min_words_too_small_for_seed():
    with pytest.raises(ValueError):
        PassageConfig(min_words=10)


def assert_removes_repeated_spans(texts: dict[int, list[str]], rows: list[Row]) -> None:
    """Assert that passages cover every 50-gram seen in an earlier document and approximately match their sources."""
    seen_hashes, n_repeated = set(), 0
    for row in sorted(rows):
        words = texts[row.doc_id]
        hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        repeated = {
            start + i
            for start, ngram_hash in enumerate(hashes)
            if ngram_hash in seen_hashes
            for i in range(50)
        }
        assert repeated <= {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        for start, end, source_id, source_start, source_end, n_edits in row.passages:
            source_words = set(texts[source_id][source_start:source_end])
            assert (
                source_id < row.doc_id
                and sum(word not in source_words for word in words[start:end])
                <= n_edits
            )
            assert end - start >= max(50, 4 * n_edits)
        seen_hashes.update(hashes)
        n_repeated += len(repeated)
    assert n_repeated > 1_000


def test_query_removes_all_50_grams_seen_in_earlier_documents(spark, larger_corpus):
    texts = {row.doc_id: split(row.text) for row in larger_corpus.documents.collect()}
    rows = queries.texts_without_repeated_passages(
        spark, larger_corpus.folder
    ).collect()
    assert_removes_repeated_spans(texts, rows)


def generate_overlapping_texts(rng: random.Random) -> Iterator[list[str]]:
    """Yield overlapping excerpts of texts with unique words, a tiny vocabulary, a repeated phrase or repeated lines."""

    def make_words(n_words: int) -> list[str]:
        return [f"w{rng.getrandbits(40)}" for _ in range(n_words)]

    lines = [make_words(rng.randint(4, 14)) for _ in range(rng.choice([3, 6, 20]))]
    small_vocab_text = rng.choices(make_words(rng.choice([2, 3, 5])), k=400)
    periodic_text = make_words(rng.choice([1, 2, 7, 13, 33, 49])) * 400
    for base_text in (
        make_words(400),
        small_vocab_text,
        periodic_text,
        sum(rng.choices(lines, k=100), []),
    ):
        for _ in range(10):
            starts = rng.choices(range(280), k=rng.randint(1, 4))
            excerpts = [
                base_text[start : start + rng.randint(10, 120)] for start in starts
            ]
            yield [
                word
                for excerpt in excerpts
                for word in excerpt + make_words(rng.randrange(3))
            ]


def test_finds_all_repeated_spans_in_fragmented_and_repetitive_texts(spark):
    texts = dict(
        enumerate(
            text
            for seed in range(30)
            for text in generate_overlapping_texts(random.Random(seed))
        )
    )
    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    assert_removes_repeated_spans(texts, remove_repeated_passages(docs).collect())


def test_finds_edited_copy_despite_earlier_partial_matches(spark):
    # The passage and its edit are synthetic.
    passage = [f"w{pos}" for pos in range(60)]
    texts = [
        *[passage[:45], passage[15:]] * 5,
        passage,
        [*passage[:30], "edited", *passage[31:]],
    ]
    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    *earlier_rows, edited_row = sorted(remove_repeated_passages(docs).collect())
    assert edited_row.passages == [(0, 60, 10, 0, 60, 1)] and not any(
        row.passages for row in earlier_rows
    )


def test_tiling_and_filtering_preserve_brute_force_alignment_coverage(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "TILE_EXCERPTS", 8)
    monkeypatch.setattr(passages, "_LEAST_PORTION_WORDS", 1 << 19)
    rng = random.Random(5)
    # The texts and their edits are synthetic.
    edits = [[], ["changed"], ["two", "added"]]
    texts = [
        " ".join(
            token
            for word in text
            for token in (rng.choice(edits) if rng.random() < 0.04 else [word])
        )
        for seed in range(4)
        for text in generate_overlapping_texts(random.Random(seed))
    ]
    seed_index = {}
    for doc_id, text in enumerate(texts):
        words = WordSpans(pa.array([text]))
        hashes = words.hashes().tolist()
        positions, seeds = number_repeated_seeds(
            *compute_minimizers(words.hashes(), words.bounds, 8, 14),
            words.bounds,
            14,
            50,
        )
        for pos, seed in zip(positions.tolist(), seeds.tolist()):
            window_start = max(pos - 100, 0)
            seed_index.setdefault(seed, []).append(
                (
                    doc_id,
                    window_start,
                    hashes[window_start : pos + 100],
                    pos - window_start,
                )
            )
    expected = {
        (doc_id, window_start + pos)
        for postings in seed_index.values()
        for doc_id, window_start, text, anchor in postings
        for source_id, _, source, source_anchor in postings
        if source_id < doc_id
        for alignment in find_long_alignments(
            text, source, [(anchor, source_anchor)], 50
        )
        for pos in range(alignment.start, alignment.end)
    }
    rows = remove_repeated_passages(documents(spark, list(enumerate(texts)))).collect()
    assert expected <= {
        (row.doc_id, pos)
        for row in rows
        for passage in row.passages
        for pos in range(*passage[:2])
    }
    assert_removes_repeated_spans(dict(enumerate(map(split, texts))), rows)


def test_repeated_word_run_longer_than_source_is_removed_in_few_passages(spark):
    rows = remove_repeated_passages(
        documents(spark, [(1, "echo " * 60), (2, "echo " * 20_000)])
    ).collect()
    source_row, repeated_row = sorted(rows)
    assert (source_row.n_removed_words, repeated_row.n_removed_words) == (0, 20_000)
    # One passage comes from the sparse seeds; the rest come from exact 50-gram matches.
    assert len(repeated_row.passages) <= 1 + 20_000 // 50


def get_removed_word_positions(rows: list[Row]) -> set[tuple[int, int]]:
    return {
        (row.doc_id, pos)
        for row in rows
        for passage in row.passages
        for pos in range(*passage[:2])
    }


def test_texts_sharing_only_boilerplate_are_pruned_before_tiling(spark, monkeypatch):
    # The texts and the edit are synthetic.
    passage = [f"w{pos}" for pos in range(60)]
    excerpt_counts = []
    original_tiles = passages._tiles
    texts = [
        [f"before{doc_id}", *passage[doc_id % 2 * 30 :][:30], f"after{doc_id}"]
        for doc_id in range(400)
    ]
    texts += [passage, [*passage[:30], "edited", *passage[31:]]]

    def tiles_spy(*args):
        excerpt_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(passages, "TILE_EXCERPTS", 16)
    monkeypatch.setattr(passages, "_tiles", tiles_spy)
    rows = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert (
        get_removed_word_positions(rows) == {(401, pos) for pos in range(60)}
        and sum(excerpt_counts) < 50
    )


def test_candidate_pruning_does_not_change_removed_words(spark, monkeypatch):
    rng = random.Random(6)
    # The texts and their edits are synthetic.
    edits = [[], ["changed"], ["two", "added"]]
    texts = [
        " ".join(
            token
            for word in text
            for token in (rng.choice(edits) if rng.random() < 0.06 else [word])
        )
        for seed in range(6)
        for text in generate_overlapping_texts(random.Random(seed))
    ]
    docs = documents(spark, list(enumerate(texts)))
    baseline = get_removed_word_positions(remove_repeated_passages(docs).collect())
    monkeypatch.setattr(passages, "_CROWDED_ROWS", 0)
    monkeypatch.setattr(passages, "_LEAST_PORTION_WORDS", 1 << 21)
    assert (
        get_removed_word_positions(remove_repeated_passages(docs).collect()) == baseline
    )


def test_max_gapped_extension_bounds_alignments_and_stops_at_long_gap():
    rng, text = random.Random(7), list(range(100))
    edited = [
        [
            token
            for word in range(300)
            for token in rng.choices([[word], [], [999], [word, 999]], [25, 2, 2, 2])[0]
        ][:100]
        for _ in range(500)
    ]
    sources = [*edited, [*text[:60], *[999] * 6, *text[60:94]]]
    upper_bounds = holder_search._max_gapped_extension(
        np.array(text, np.uint32), np.array(sources, np.uint32)
    )
    assert all(
        bound >= next(align(text, source, [(0, 0)])).end
        for bound, source in zip(upper_bounds, sources)
    )
    assert upper_bounds[-1] == 60
