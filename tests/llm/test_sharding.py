import bisect
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from loadwright.errors import ConfigurationError
from loadwright.llm import jobs
from loadwright.llm.__main__ import main
from loadwright.llm.sharding import (
    ShardAllocation,
    assign_shards,
    build_hash_ring,
    allocate_with_bounded_loads,
)
from tests.llm.corpora import documents, edge_case_texts, load_sample_texts
from tests.support import assert_same_multiset


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_overflow_is_assigned_clockwise_after_home_keys():
    allocations = allocate_with_bounded_loads(
        {2: 5, 0: 1}, owners=[0, 1, 2], capacities=[2, 2, 2]
    )
    assert allocations == [
        ShardAllocation(0, 0, 1, 0, 0),
        ShardAllocation(2, 0, 2, 2, 0),
        ShardAllocation(2, 2, 1, 0, 1),
        ShardAllocation(2, 3, 2, 1, 0),
    ]


def test_job_balances_shards_and_keeps_most_rows_on_home_shard(spark, sample_corpus):
    rows = jobs.shard_documents(spark, sample_corpus).collect()
    assert_balanced_and_contiguous(rows, 40)
    node_hashes, owners = zip(*build_hash_ring(40, 256), strict=True)

    def build_expected_row(doc_id, text):
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42), signed=True
        )
        return (
            doc_id,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            owners[bisect.bisect_left(node_hashes, key_hash) % len(node_hashes)],
        )

    actual = [(row.doc_id, row.size, row.text_crc32, row.home_shard) for row in rows]
    assert_same_multiset(
        actual, [build_expected_row(*row) for row in load_sample_texts(sample_corpus)]
    )
    home_counts = Counter(row.home_shard for row in rows)
    assert sum(row.shard == row.home_shard for row in rows) == sum(
        min(count, 25) for count in home_counts.values()
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    before, after = (
        dict(assign_shards(docs_df, n, slack=0.05).select("doc_id", "shard").collect())
        for n in (20, 21)
    )
    assert max(Counter(before.values()).values()) <= 1050
    assert sum(before[key] != after[key] for key in before) < 0.1 * len(before)


@pytest.mark.parametrize(
    "texts", [edge_case_texts() + [(7, "hot")] * 200, []], ids=["odd", "empty"]
)
def test_shards_stay_balanced_with_edge_cases_and_hot_key(texts):
    rows = assign_shards(documents(texts), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    assert_same_multiset(
        [(row.doc_id, row.text, row.rank, row["a.b`c"]) for row in rows],
        [(*row, "rank", "a.b`c") for row in texts],
    )


def test_rejects_zero_shards():
    with pytest.raises(ConfigurationError):
        assign_shards(documents([]), 0)


def test_cli_writes_output(spark, tmp_path):
    documents([(1, None), (2, "é")]).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "shard_documents",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "shards"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "size", "text_crc32"
    )
    assert_same_multiset(output_df.collect(), [(16, 0), (18, zlib.crc32("é".encode()))])


def test_shards_and_slots_match_sequential_ring_traversal():
    ring = build_hash_ring(7, 3)
    ids = range(0, 1500, 3)
    capacities = [72] * 3 + [71] * 4
    hashes = {
        key: (xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42) + 2**63) % 2**64
        - 2**63
        for key in ids
    }
    pending = sorted(
        (bisect.bisect_left(ring, (hashes[key],)) % len(ring), hashes[key], key)
        for key in ids
    )
    loads, expected = Counter(), []
    while pending:
        node, key_hash, key = pending.pop(0)
        shard = ring[node][1]
        if loads[shard] < capacities[shard]:
            expected.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            pending.append(((node + 1) % len(ring), key_hash, key))
    sharded_df = assign_shards(
        documents([(key, "") for key in ids]), 7, virtual_nodes=3
    )
    assert_same_multiset(
        sharded_df.select("doc_id", "shard", "slot").collect(), expected
    )
