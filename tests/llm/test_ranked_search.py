import math
import re
from collections import Counter

import pytest

from loadwright.llm import corpus, jobs
from loadwright.llm.ranked_search import Bm25Params, rank_documents
from tests.llm.corpora import (
    documents,
    lower,
    edge_case_texts,
    generate_prose,
    run_reference_query,
)
from tests.support import assert_same_multiset


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))


def brute_force_bm25(texts, items, top_k, k1=20, b=50):
    doc_term_freqs = [(doc_id, terms(text)) for doc_id, text in texts if terms(text)]
    num_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def compute_score(term_freqs, query_terms):
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms & term_freqs
        )

    for item_id, text in items:
        query_terms = terms(text)
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_term_freqs
            if (score := compute_score(term_freqs, query_terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], start=1)
        )


def assert_matches_reference(texts, items, top_k, params=Bm25Params(), **plan_options):
    queries_df = documents(items).withColumnRenamed("doc_id", "item_id")
    result_df = rank_documents(
        documents(texts), queries_df, top_k, params, **plan_options
    )
    assert_same_multiset(
        result_df.collect(), brute_force_bm25(texts, items, top_k, *params)
    )


def test_edge_case_documents_and_items():
    assert_matches_reference(
        edge_case_texts(),
        [*edge_case_texts(), (1, "ONE one_àb ÀB İ"), (2, "unheard-of")],
        5,
    )


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "plan"),
    [
        (
            0,
            {
                "bundle_items": 3,
                "block_documents": 17,
                "stage_shares": (0.01, 0.1, 0.5),
            },
        ),
        (2**20, {"stage_shares": ()}),
    ],
)
def test_ranking_is_independent_of_stage_bundle_and_block_settings(
    monkeypatch, max_broadcast_bytes, plan
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    texts = [
        (index * 37 % 211, generate_prose(index % 60, 3 + index % 60, 300))
        for index in range(200)
    ]
    assert_matches_reference(
        texts,
        [(index, generate_prose(-index, index, 300)) for index in range(14)],
        7,
        Bm25Params(12, 75),
        **plan,
    )


def test_ties_resolve_to_lowest_id_and_term_in_all_documents_has_zero_idf():
    texts = [
        (None, "all some"),
        *((2000 - index, "all some" if index % 2 else "all") for index in range(600)),
    ]
    assert_matches_reference(
        texts, [(1, "all"), (2, "some all")], 3, block_documents=100
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_empty_tables(texts, items):
    assert_matches_reference(texts, items, 5)


def test_job_on_sample_corpus(spark, sample_corpus):
    tables = {
        name: jobs.read_table(spark, sample_corpus, name)
        for name in ("documents", "benchmark")
    }
    result_df = jobs.closest_documents(spark, sample_corpus)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_multiset(
        result_df.collect(), run_reference_query("closest_documents", **tables)
    )
