"""Tests for jump consistent hashing against the published algorithm and for shard and slot invariants."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from litrank.cli import main
from litrank.llm import sharding
from litrank.llm.jobs import JOBS, shard_documents
from litrank.llm.sharding import assign_shards, jump_hash, find_moved_rows, write_shards
from tests.expected import create_df, collect_sorted, settings
from tests.llm.rows import collect_by_id, create_documents_df


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    shards_df = create_df(spark, "key long", zip(keys)).select(
        *(jump_hash(col("key"), n_shards) for n_shards in shard_counts)
    )
    assert shards_df.collect() == [
        tuple(reference_jump_hash(key, n_shards) for n_shards in shard_counts)
        for key in keys
    ]


def test_adding_shard_moves_rows_evenly_and_only_to_new_shard(spark):
    moved_rows = find_moved_rows(spark.range(22_000), 10, 11, "id").collect()
    assert {row.new_shard for row in moved_rows} == {10}
    assert sorted(Counter(row.shard for row in moved_rows).values()) == pytest.approx(
        [200] * 10, rel=0.25
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    keys = [*map(str, range(3000)), "7", None, None]
    df = create_df(spark, "doc_id string, slot string", [(key, "old") for key in keys])
    assignments = collect_sorted(assign_shards(df, 7).select("doc_id", "shard", "slot"))
    slots_by_shard = defaultdict(list)
    for _, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert len(assignments) == 3003 and sorted(slots_by_shard) == list(range(7))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        collect_sorted(
            assign_shards(df.repartition(5), 7).select("doc_id", "shard", "slot")
        )
        == assignments
    )


def test_skewed_key_is_split_across_partitions_without_changing_slots(
    spark, monkeypatch
):
    df = create_df(spark, "doc_id long", zip([*range(2000), *[7] * 2000, *[None] * 50]))
    expected = collect_sorted(assign_shards(df, 5))
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 100)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(df, 5)
        assert collect_sorted(sharded_df) == expected
        assert (
            sharded_df.filter("doc_id = 7")
            .select(spark_partition_id())
            .distinct()
            .count()
            >= 4
        )


def test_shard_files_store_rows_in_slot_order(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(spark.range(900), 2, str(tmp_path / "shards"), "id")
    assignments = assign_shards(spark.range(900), 2, "id").orderBy("slot").collect()
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        stored_keys = [
            key for file in files for key in pq.read_table(file)["id"].to_pylist()
        ]
        assert len(files) > 1 and stored_keys == [
            row.id for row in assignments if row.shard == shard
        ]


def test_job_reports_sizes_and_checksums(spark, tmp_path):
    create_documents_df(spark, [None, "", "naïve"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_rows = collect_by_id(
        shard_documents(spark, str(tmp_path)), "size", "text_crc32", "law"
    )
    assert report_rows == [
        (16, 0, "key"),
        (16, 0, "key"),
        (22, zlib.crc32("naïve".encode()), "key"),
    ]


def test_job_runs_from_cli(spark, tmp_path):
    create_documents_df(spark, ["text"] * 50).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command = (
        f"shard_documents --input-dir {tmp_path} --n-shards 3 --save {tmp_path}/shards"
    )
    assert main(command.split(), JOBS) == 0
    assert set(collect_by_id(spark.read.parquet(f"{tmp_path}/shards"), "shard")) == {
        0,
        1,
        2,
    }


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(spark.range(1), 0, "id")
