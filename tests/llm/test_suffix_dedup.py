import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright import storage
from loadwright.llm import jobs, suffix_array, suffix_dedup, suffix_order
from loadwright.llm.suffix_array import BlockLayout, adjacent_suffixes, rank_suffixes
from loadwright.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    generate_prose,
    load_sample_texts,
)
from tests.support import assert_same_multiset


def brute_force_suffix_dedup(texts, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    counts = Counter(
        data[pos : pos + length]
        for _, data in encoded
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def assert_exact(texts, length, **options):
    actual = (
        remove_repeated_bytes(documents(texts), length, **options)
        .select("doc_id", "removed", "kept")
        .collect()
    )
    assert_same_multiset(actual, brute_force_suffix_dedup(texts, length))


def build_suffix_entries(symbols):
    """Return the suffix array and the suffix entries, with the ranks the recursive step would compute."""
    order = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    rank = Counter({pos: index + 1 for index, pos in enumerate(order)})
    padded = [*symbols, 0]
    entries = [
        (i, *padded[i : i + 2], rank[i + (1 - i) % 3], rank[i + (2 - i) % 3])
        for i in sorted(order)
    ]
    return order, np.array(entries, np.int64).reshape(-1, 5).T


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 2**40]), max_size=70))
def test_suffixes_are_merged_and_range_partitioned_in_order(symbols):
    order, entries = build_suffix_entries(symbols)
    assert suffix_order.merged_order(entries).tolist() == order
    ranges, _ = suffix_order.suffix_ranges(entries[:, order[4::5]], entries)
    assert ranges[order].tolist() == [index // 5 for index in range(len(order))]


def test_skewed_triple_is_spread_over_ranges_with_same_rank_base():
    triples = np.array(
        [(pos, 5, 5, 5 if 100 <= pos < 900 else pos // 100) for pos in range(1000)]
    ).T
    ranges, base_ranges = suffix_order.triple_ranges(triples[:, 100::100], triples)
    assert np.bincount(ranges).max() < 120
    assert set(base_ranges[ranges[100:900]]) == {1}


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**31, 2**31 + 1, 2**50])] * 3),
        max_size=60,
    )
)
def test_wide_entries_are_sorted_ranked_and_partitioned_exactly(rows):
    entries = (
        np.array([(pos, *row, pos) for pos, row in enumerate(rows)], np.int64)
        .reshape(-1, 5)
        .T
    )
    order = sorted(range(len(rows)), key=rows.__getitem__)
    assert suffix_order.order_by(entries[1:4]).tolist() == order
    assert suffix_order.triple_names(entries[:4]).tolist() == [
        sorted(rows).index(row) for row in rows
    ]
    partitioned, offsets, _ = suffix_order.split(
        entries[:, order[4::5]], entries, suffix_order.prefix_ranges
    )
    expected = [set(order[start : start + 5]) for start in range(0, len(rows) + 1, 5)]
    assert [
        set(partition) for partition in np.split(partitioned, offsets[1:-1])
    ] == expected


def test_sort_bounds_shuffle_size_and_pairs_duplicates_contiguously(spark, monkeypatch):
    def record_shuffle_size(strings, layout, sort):
        rows = strings.toArrow().to_struct_array()
        shuffle_sizes.append(
            sum(
                4 * sort.width * len(sort.entries(layout, row, np.asarray)[0])
                for row in rows
            )
        )
        return partition_entries(strings, layout, sort)

    shuffle_sizes = []
    partition_entries = suffix_array._deal
    rng = random.Random(3)
    layout = BlockLayout(2, 3000)
    monkeypatch.setattr(suffix_array, "_deal", record_shuffle_size)
    passage = rng.randbytes(300)
    texts = [
        rng.randbytes(size) + bytes([size]) + passage + bytes([size])
        for size in range(12)
    ]
    rows = [(0, texts[:6], [False] * 6), (1, texts[6:], [False] * 6)]
    with storage.scratch_space(spark) as store:
        blocks_df = store(
            spark.createDataFrame(
                rows, "block bigint, texts array<binary>, twice array<boolean>"
            )
        )
        (first, second), _ = layout.unpack(
            adjacent_suffixes(blocks_df, layout, 200, store).toArrow()["entries"], 2
        )
    assert list(Counter(second - first).values()) == [101] * 11
    assert len(shuffle_sizes) <= 6 and sum(shuffle_sizes) < 40 * sum(map(len, texts))


@pytest.mark.parametrize("stride", [30, 3 * 2**32])
def test_recursion_ranks_suffixes_globally_across_blocks(spark, stride):
    rng = random.Random(2)
    layout = BlockLayout(12, stride)
    strings = [
        [1] * 26,
        [2],
        *(rng.choices([1, 2, 3], [8, 1, 1], k=size) for size in range(17, 27)),
    ]
    rows = [
        (block, np.array(symbols, layout.word).tobytes())
        for block, symbols in enumerate(strings)
    ]
    with storage.scratch_space(spark) as store:
        ranked_df = rank_suffixes(
            store(spark.createDataFrame(rows, "block bigint, symbols binary")),
            layout,
            27,
            store,
        )
        (positions, ranks), _ = layout.unpack(ranked_df.toArrow()["entries"], 2)
    actual = [
        strings[position // stride][position % stride :]
        for position in positions[np.argsort(ranks)]
    ]
    assert actual == sorted(
        symbols[pos:] for symbols in strings for pos in range(len(symbols))
    )
    assert sorted(ranks) == list(range(1, len(actual) + 1))


def test_adjacent_suffixes_are_removed_only_if_bytes_match(monkeypatch):
    def make_misaligned_pairs(blocks, layout, length, store):
        pairs = adjacent_suffixes(blocks, layout, length, store).toArrow()
        (first, second), offsets = layout.unpack(pairs["entries"], 2)
        assert len(first) == 6
        pairs = pairs.set_column(
            1, "entries", layout.pack([first, np.roll(second, 1)], offsets)
        )
        return blocks.sparkSession.createDataFrame(pairs)

    monkeypatch.setattr(suffix_dedup, "adjacent_suffixes", make_misaligned_pairs)
    result_df = remove_repeated_bytes(documents([(1, "abcdefgh"), (2, "abcdefgh")]), 3)
    assert [row.removed for row in result_df.collect()] == [[], []]


def test_edge_cases_and_repeats_near_min_length():
    noise = [random.Random(seed).randbytes(200).hex() for seed in range(5)]
    texts = [
        (1, f"<{noise[0][:199]}>"),
        (2, f"[{noise[0][:199]}]"),
        (3, f"<{noise[1][:200]}>"),
        (4, f"[{noise[1][:200]}]"),
        (5, noise[2][:150]),
        (6, noise[2][150:300]),
        (7, noise[2][:300]),
        (8, "a" * 200),
        (9, "b" * 201),
        (10, "xyzzy" * 41),
        (11, f"é{noise[3]}é"),
        (12, f"©{noise[3]}è"),
    ]
    assert_exact(edge_case_texts() + texts, 200)


@pytest.mark.parametrize("max_bucket_bytes", [150, 2**20])
def test_dense_repeats_with_and_without_splitting_buckets(max_bucket_bytes):
    rng = random.Random(1)
    texts = [
        (index, "".join(rng.choices("ab", [4, 1], k=rng.randrange(200))))
        for index in range(150)
    ]
    texts += [
        (
            200 + index,
            f"{generate_prose(index, 4)} a passage that many share {generate_prose(-index, 4)}",
        )
        for index in range(80)
    ]
    assert_exact(texts, 24, max_bucket_bytes=max_bucket_bytes)


@pytest.mark.parametrize("length", [1, 8])
def test_finds_all_repeats_with_multiple_waves(length):
    assert_exact(
        [
            (index, f"{generate_prose(index % 7, 9)} {generate_prose(index, 3)}")
            for index in range(20)
        ],
        length,
        waves=2,
    )


def test_empty_input():
    assert_exact([], 200)


def test_job_matches_reference_on_sample_corpus(spark, sample_corpus):
    def build_expected_row(doc_id, spans, kept_bytes):
        n_removed = sum(end - start for start, end in spans)
        return (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in brute_force_suffix_dedup(load_sample_texts(sample_corpus), 200)
    ]
    assert_same_multiset(jobs.repeated_bytes(spark, sample_corpus).collect(), expected)
