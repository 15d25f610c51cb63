import random
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from loadwright.llm import jobs
from loadwright.llm.components import connected_components
from loadwright.llm.corpus import workspace
from loadwright.llm.hamming_trie import link_similar_fingerprints
from loadwright.llm.simhash import group_near_duplicates
from tests.llm.corpora import (
    documents,
    lower,
    edge_case_texts,
    generate_prose,
    load_sample_texts,
    split_words,
)
from tests.support import assert_same_multiset, bag, make_df


def fingerprint(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 1 << bit) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(values, distance):
    return find_connected_components(
        values,
        (
            (a, b)
            for a in values
            for b in values
            if ((a ^ b) % 2**64).bit_count() <= distance
        ),
    )


def brute_force_simhash_dedup(texts):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    components = cluster_by_hamming_distance({fp for _, fp in fingerprints}, 2)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


@pytest.mark.parametrize(
    ("distance", "max_pair_size"), [(2, 50_000), (2, 60), (3, 50_000), (0, 50_000)]
)
def test_trie_components_match_brute_force_hamming_clusters(
    spark, distance, max_pair_size
):
    rng = random.Random(distance)
    values = set()
    for centre, size in [
        (0, 40),
        (2**64 - 1, 40),
        (rng.getrandbits(64), 500),
        *((rng.getrandbits(64), 3) for _ in range(200)),
    ]:
        values |= {
            (centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6))))
            - 2**63
            for _ in range(size)
        }
    fingerprints_df = make_df("fingerprint bigint", *zip(values))
    with workspace(spark) as store:
        edges = link_similar_fingerprints(
            fingerprints_df, distance, store, max_pair_size
        ).collect()
    assert find_connected_components(values, edges) == cluster_by_hamming_distance(
        values, distance
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(1, 60), 59)
    edges = [*pairwise(chain), *((5000, leaf) for leaf in range(1000, 1300))]
    with workspace(spark) as store:
        roots = bag(
            connected_components(make_df("node bigint, other bigint", *edges), store)
        )
    assert roots == [(node, 1) for node in range(2, 60)] + [
        (node, 1000) for node in [*range(1001, 1300), 5000]
    ]


def test_edge_cases_and_near_duplicates():
    long_text = generate_prose(1, 3000)
    texts = edge_case_texts() + [
        (3, long_text),
        (2, long_text.upper().replace("É", "é").replace("Ö", "ö")),
        (4, long_text + " more"),
        (5, "a b c d"),
    ]
    rows = group_near_duplicates(documents(texts)).collect()
    assert_same_multiset(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows],
        brute_force_simhash_dedup(texts),
    )
    assert {row.component_id for row in rows if row.doc_id in (2, 3, 4)} == {2}
    assert_same_multiset(
        [row.doc_id for row in rows if not row.is_first],
        [3, 4, 1001, 1002, 1006, None, None],
    )


def test_empty_input():
    assert group_near_duplicates(documents([])).collect() == []


def test_job_matches_reference_on_sample_corpus(spark, sample_corpus):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_simhash_dedup(
            load_sample_texts(sample_corpus)
        )
    ]
    assert_same_multiset(
        jobs.near_duplicate_groups(spark, sample_corpus).collect(), expected
    )
