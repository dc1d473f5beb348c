import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from burdenmart.llm.jobs import shard_placement
from burdenmart.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_keyed_documents,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)

N_KEYS = 40_000


def get_shard_assignments(spark, *layouts):
    return (
        spark.range(N_KEYS)
        .select(*(shard_for_key("id", layout) for layout in layouts))
        .collect()
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distributes_rows_in_proportion_to_shard_weight(spark):
    layout = [replace(shard, weight=shard.number) for shard in build_uniform_layout(7)]
    counts = Counter(shard for (shard,) in get_shard_assignments(spark, layout))
    assert counts == pytest.approx({n: N_KEYS * n / 21 for n in range(1, 7)}, rel=0.08)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    assignments = get_shard_assignments(
        spark, build_uniform_layout(16), build_uniform_layout(17)
    )
    target_counts = Counter(after for before, after in assignments if before != after)
    assert target_counts == {16: pytest.approx(N_KEYS / 17, rel=0.08)}


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    layout = build_uniform_layout(16)
    reweighted_layout = [
        replace(shard, weight=3) if shard.number == 5 else shard for shard in layout
    ]
    moves = {
        move
        for move in get_shard_assignments(spark, layout, reweighted_layout[::-1])
        if move[0] != move[1]
    }
    assert moves
    for before, after in moves:
        level = next(
            name
            for name in ("region", "rack", "number")
            if getattr(layout[before], name) != getattr(layout[after], name)
        )
        assert getattr(layout[after], level) == getattr(layout[5], level)


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, ["a"]), layout)


def test_assigns_slots_to_null_and_duplicate_keys_and_preserves_columns(spark):
    rows = [
        (key, text)
        for key in (None, 1, 1, 2)
        for text in (*EDGE_CASE_TEXTS, random_text(1, 50_000))
    ]
    docs = with_clashing_columns(make_keyed_documents(spark, rows))
    assigned = assign_shards(
        docs.withColumn("shard", docs.text), build_uniform_layout(4)
    )
    assert assigned.columns == [*docs.columns, "shard", "slot"]
    actual = assigned.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == 3
    assert_contiguous_slots(actual)
    assert (
        assign_shards(make_documents(spark, []), build_uniform_layout(4)).collect()
        == []
    )


def test_slots_do_not_depend_on_partitioning(spark, setting, as_if_large):
    docs = spark.range(3_000).toDF("doc_id")
    baseline = sorted(assign_shards(docs, build_uniform_layout(1)).collect())
    setting("spark.sql.shuffle.partitions", "37")
    assert (
        sorted(assign_shards(docs.repartition(5), build_uniform_layout(1)).collect())
        == baseline
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_slot_assignment_spreads_hot_key_across_partitions(spark, setting, hot_key):
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_key = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(hot_key)
    docs = spark.range(N_KEYS, numPartitions=32).select(skewed_key.alias("doc_id"))
    assigned = assign_shards(docs, build_uniform_layout(4))
    rows = assigned.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == N_KEYS
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < N_KEYS / 4

    setting("spark.sql.shuffle.partitions", "1")
    single_partition_rows = assign_shards(docs, build_uniform_layout(4)).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        map(tuple, single_partition_rows)
    )


def test_shards_round_trip_through_parquet(spark, tmp_path):
    assigned = assign_shards(
        make_documents(spark, map(str, range(500))), build_uniform_layout(4)
    )
    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=50)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored.select(assigned.columns).collect()) == sorted(
        assigned.collect()
    )
    assert len(stored.inputFiles()) >= 10


def test_job_assigns_every_document_to_a_shard(spark, sample_dir):
    content_by_id = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_stored_rows(sample_dir, "documents")
    }
    rows = shard_placement(spark, sample_dir).collect()
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in content_by_id.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
