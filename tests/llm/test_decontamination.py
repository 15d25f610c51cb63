import random
import re
from itertools import combinations, product

import pytest

from loadwright.llm import corpus, jobs
from loadwright.llm.decontamination import find_contamination
from tests.llm.corpora import (
    documents,
    lower,
    edge_case_texts,
    generate_prose,
    run_reference_query,
)
from tests.support import assert_same_multiset, bag, make_df


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def make_benchmark_df(*items):
    return make_df("item_id bigint, text string", *items)


def brute_force_contamination(texts, items, size):
    ngram_index = {}
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in texts:
        words, hit_positions, matched_ids = terms(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def assert_matches_reference(texts, items, size):
    result_df = find_contamination(documents(texts), make_benchmark_df(*items), size)
    assert_same_multiset(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect(),
        brute_force_contamination(texts, items, size),
    )


def test_edge_case_documents_and_items():
    passage = " ".join(terms(generate_prose(1005, 40_000))[-25:])
    items = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, "..."),
        (4, "ONE!"),
        (5, "àb"),
        (6, "It S"),
        (None, generate_prose(1006, 12)),
    ]
    assert_matches_reference(edge_case_texts(), items, 10)


@pytest.mark.parametrize("max_broadcast_bytes", [0, corpus.MAX_BROADCAST_BYTES])
def test_overlapping_occurrences_with_and_without_broadcasts(
    monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = random.Random(2)
    texts = [
        (index, " ".join(rng.choices("aAbcd", k=rng.randrange(60))))
        for index in range(60)
    ]
    assert_matches_reference(
        texts,
        [(index, "-".join(rng.choices("abcde", k=2 + index))) for index in range(8)],
        4,
    )


def test_proximity_allows_inserted_words():
    texts = [
        (1, "so red, very green blue pink x y"),
        (2, "red a b c green blue pink"),
        (3, "green red blue pink"),
    ]
    result_df = find_contamination(
        documents(texts), make_benchmark_df((9, "red green blue pink")), slop=2
    )
    assert bag(result_df, "doc_id", "near_hits", "near_item_ids") == [
        (1, [(1, 6)], [9]),
        (2, [], []),
        (3, [], []),
    ]


def test_proximity_requires_ordered_terms_at_distinct_positions():
    def brute_force_proximity(words, size=4, slop=2):
        hit_positions, matched_ids = set(), set()
        for (item_id, text), start in product(items, range(len(words))):
            for offset in range(max(len(terms(text)) - size + 1, 1)):
                ngram = terms(text)[offset : offset + size]
                candidates = combinations(
                    range(start + 1, min(start + len(ngram) + slop, len(words))),
                    len(ngram) - 1,
                )
                ends = [
                    max((start, *positions))
                    for positions in candidates
                    if [words[pos] for pos in (start, *positions)] == ngram
                ]
                hit_positions.update(range(start, min(ends, default=-1) + 1))
                matched_ids.update([item_id] if ends else [])
        return len(hit_positions), sorted(matched_ids)

    rng = random.Random(4)
    texts = [
        (index, " ".join(rng.choices("abcdxy", k=rng.randrange(30))))
        for index in range(150)
    ]
    items = [
        (index, " ".join(rng.choices("abcd", k=3 + index))) for index in range(4)
    ] + [(8, "a b b"), (9, "y")]
    result_df = find_contamination(
        documents(texts), make_benchmark_df(*items), 4, slop=2
    )
    exact_match_cols = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    expected = [
        (*row, *brute_force_proximity(terms(texts[row[0]][1])))
        for row in brute_force_contamination(texts, items, 4)
    ]
    assert bag(result_df, *exact_match_cols, "n_near", "near_item_ids") == expected


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(texts, items):
    assert_matches_reference(texts, items, 10)


def test_job_on_sample_corpus(spark, sample_corpus):
    tables = {
        name: jobs.read_table(spark, sample_corpus, name)
        for name in ("documents", "benchmark")
    }
    expected = run_reference_query("benchmark_overlap", **tables)
    assert any(row[-1] for row in expected)
    rows = jobs.benchmark_overlap(spark, sample_corpus).collect()
    assert_same_multiset([row[:-2] for row in rows], expected)
    assert all(
        row.n_near >= row.n_hit and row.n_near_items >= row.n_items for row in rows
    )
