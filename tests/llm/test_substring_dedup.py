import random
from hashlib import md5, sha256

import pytest

from loadwright.llm import jobs
from loadwright.llm.substring_dedup import find_repeats, remove_repeated_words
from tests.llm.corpora import documents, edge_case_texts, load_sample_texts, split_words
from tests.support import assert_same_multiset, bag


def brute_force_substring_dedup(texts, window):
    seen = set()
    for doc_id, text in sorted(
        texts,
        key=lambda row: (row[0] is None, row[0], md5((row[1] or "").encode()).digest()),
    ):
        words, removed = split_words(text), set()
        for pos in range(len(words) - window + 1):
            if (ngram := tuple(words[pos : pos + window])) in seen:
                removed.update(range(pos, pos + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_matches_reference(texts, window, **options):
    rows = remove_repeated_words(documents(texts), window, **options).collect()
    assert_same_multiset(
        [
            (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
            for row in rows
        ],
        brute_force_substring_dedup(texts, window),
    )
    assert all((row.doc_id, row.text) in texts for row in rows if not row.n_removed)


def make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_edge_cases_and_repeats_at_every_alignment():
    texts = [(0, make_number_sequence(0, 1000))]
    texts += [
        (1 + shift, make_number_sequence(41 * shift, 41 * shift + 20))
        for shift in range(10)
    ]
    texts += [
        (20 + shift, make_number_sequence(500 + 41 * shift, 519 + 41 * shift) + " end")
        for shift in range(10)
    ]
    assert_matches_reference(
        edge_case_texts()
        + texts
        + [(40, "la " * 20), (41, "li " * 21), (42, "a b c " * 500)],
        20,
    )


@pytest.mark.parametrize(
    ("window", "max_bucket_hits"), [(8, 2048), (7, 150), (1, 2048)]
)
def test_dense_repeats_with_and_without_splitting_buckets(window, max_bucket_hits):
    rng = random.Random(window)
    texts = [
        (index, " ".join(rng.choices("abc", [3, 2, 1], k=rng.randrange(90))))
        for index in range(120)
    ]
    assert_matches_reference(texts, window, max_bucket_hits=max_bucket_hits)


def test_hits_extend_to_maximal_repeats_despite_earlier_partial_match():
    texts = [
        (1, make_number_sequence(10, 20) + " dead end"),
        (2, make_number_sequence(0, 200)),
        (3, f"a b {make_number_sequence(3, 157)} c"),
        (4, make_number_sequence(5, 25)),
    ]
    assert bag(find_repeats(documents(texts))) == [(3, 2, 156, 2, 3), (4, 0, 20, 2, 5)]


def test_bucket_larger_than_slice_is_streamed():
    texts = [
        (index, f"{index % 7} {make_number_sequence(1000, 1024)} {index % 5}")
        for index in range(12_000)
    ]
    rows = (
        remove_repeated_words(documents(texts), max_bucket_hits=10**6)
        .select("doc_id", "n_removed")
        .collect()
    )
    assert_same_multiset(
        rows,
        [
            (doc_id, n_removed)
            for doc_id, _, n_removed, _ in brute_force_substring_dedup(texts, 20)
        ],
    )


def test_empty_input():
    assert_matches_reference([], 20)


def test_job_matches_reference_on_sample_corpus(spark, sample_corpus):
    expected = brute_force_substring_dedup(load_sample_texts(sample_corpus), 20)
    digests = [
        (*counts, sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in expected
    ]
    assert_same_multiset(jobs.repeated_words(spark, sample_corpus).collect(), digests)
