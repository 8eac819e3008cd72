from bisect import bisect_left
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import xxhash64

from macroframe.llm import sharding
from macroframe.llm.queries import shard_report
from macroframe.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from macroframe.session import create_small_df
from tests.building import rows
from tests.llm.corpus import collect_column


def keys(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_balanced_and_gapless(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    return sum(sizes)


@pytest.mark.parametrize("count", [1, 15, 1003])
def test_shard_sizes_differ_by_at_most_one(spark, count):
    assert assert_balanced_and_gapless(assign_shards(keys(spark, count)), 16) == count


def test_hash_ring_probing_skips_only_full_shards(spark):
    positions, owners = zip(*build_hash_ring(5, 3))
    sharded_df = assign_shards(keys(spark, 2000), 5, virtual_nodes=3, slack=0.1)
    assignments = sharded_df.select(xxhash64("doc_id"), "shard", "hops").collect()
    loads = Counter(shard for _, shard, _ in assignments)
    capacity = compute_shard_capacities(2000, 5, 0.1)[0]

    assert max(loads.values()) == capacity and min(loads.values()) < capacity
    for position, shard, hops in assignments:
        *skipped_shards, final_shard = (
            owners[(bisect_left(positions, position) + step) % 15]
            for step in range(hops + 1)
        )
        assert final_shard == shard and all(
            loads[skipped] == capacity for skipped in skipped_shards
        )


def test_adding_shard_or_rows_reassigns_few_rows(spark):
    original_shards = collect_column(assign_shards(keys(spark, 20_000)), "shard")

    def compute_reassigned_fraction(resharded_df):
        return sum(
            a != b
            for a, b in zip(original_shards, collect_column(resharded_df, "shard"))
        ) / len(original_shards)

    assert (
        1 / 17 - 0.001
        <= compute_reassigned_fraction(assign_shards(keys(spark, 20_000), 17))
        < 2 / 17
    )
    assert compute_reassigned_fraction(assign_shards(keys(spark, 20_200))) < 0.01


def test_assignment_is_independent_of_partitioning(spark, monkeypatch):
    expected = rows(assign_shards(keys(spark, 500), 4, virtual_nodes=2))
    monkeypatch.setattr(sharding, "LANES_PER_TASK", 30)
    assert (
        rows(assign_shards(keys(spark, 500).repartition(3), 4, virtual_nodes=2))
        == expected
    )


def test_shards_stay_balanced_with_hot_key_nulls_and_duplicates(spark):
    sources = [(n, "hot" if n % 2 else f"s{n % 40}") for n in range(400)] + [
        (None, None)
    ] * 70
    sharded_df = assign_shards(
        create_small_df(spark, sources, "doc_id bigint, source string"), 8, key="source"
    )
    assert assert_balanced_and_gapless(sharded_df, 8) == 470


def test_shard_report_measures_text_size_in_bytes(spark, tables):
    report_df = shard_report(spark, tables(documents=[(1, None), (2, ""), (3, "é😀")]))
    assert rows(
        report_df, "doc_id", "size", "text_crc32", "law", "slot", "grown_shard"
    ) == [
        (1, 1, 0, "rows", 0, None),
        (2, 1, 0, "rows", 0, None),
        (3, 7, crc32("é😀".encode()), "rows", 0, None),
    ]
