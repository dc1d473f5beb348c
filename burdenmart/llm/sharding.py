"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the row key and
the child's name, divided by the child's weight. The child with the lowest score is selected (the
straw buckets of Weil et al., 2006). Scores depend on nothing else, so rows are distributed in
proportion to weight. When weights change, a row only moves into a subtree whose weight increased
or out of one whose weight decreased.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenmart.llm.columns import as_column, evaluate_once
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.session import materialize

_LEVELS = ("region", "rack", "number")
_DRAW_BITS = 52
_MIN_RANGE_BITS = 8
_MIN_SKEWED_RANGE_ROWS = 1000
_RANGE_KEY = ["shard", "range"]
_PART_KEY = [*_RANGE_KEY, "part"]


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. Rack and region weights are the sums of their shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of `n_shards` equally weighted shards, filling racks and regions in order.

    If all regions are full, adding a shard creates a new region and rows move only to that shard.
    Otherwise its region gains weight, and incoming rows are spread across that region's shards.
    """
    rack_ids = [shard_id // shards_per_rack for shard_id in range(n_shards)]
    return [
        Shard(shard_id, f"region-{rack_id // racks_per_region}", f"rack-{rack_id}")
        for shard_id, rack_id in enumerate(rack_ids)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for each key, based only on its string value and the layout.

    All null keys map to the same shard. Shards with weight 0 receive no rows. Each row requires
    one hash per child along its path through the tree, rather than one per shard.
    """
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    weights = [shard.weight for shard in layout]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    tree = _build_subtrees([shard for shard in layout if shard.weight], _LEVELS)
    regions = F.from_json(F.lit(json.dumps(tree)), _tree_type(len(_LEVELS)))

    def select_shard(key_hash: Column) -> Column:
        racks = _select_child(key_hash, regions)
        return _select_child(key_hash, _select_child(key_hash, racks))

    return evaluate_once(F.xxhash64(as_column(key).cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    shuffle_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, a contiguous 0-based row number per shard.

    Slots are ordered by a hash of `shuffle_by` (default: `key`), giving each shard a pseudorandom
    order that is independent of partitioning. Rows with the same key, including null, go to the
    same shard. Rows that tie on `shuffle_by` get consecutive slots in arbitrary order. When
    sharding by a coarse key such as site, shuffle by the row ID. Empty input gives empty output.

    To avoid sending a whole shard or hot key through one task, rows are numbered within hash
    ranges. A first pass over only the key and ordering columns counts the rows per range, and
    skewed ranges are split further. `df` is read more than once and must be deterministic.
    """
    order_cols = [
        F.col(name).alias(f"by_{index}")
        for index, name in enumerate(shuffle_by or [key])
    ]
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(
        _MIN_RANGE_BITS, (8 * n_partitions // max(len(layout), 1)).bit_length()
    )
    sharded_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(key, layout).alias("shard"),
        F.struct(F.xxhash64(*order_cols), *order_cols).alias("order"),
        F.shiftright(F.xxhash64(*order_cols), 64 - range_bits).alias("range"),
    )
    sharded_df, counts_df = _split_skewed_ranges(sharded_df, n_partitions)
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range", "part")
    )
    part_offsets = Lookup.of(
        counts_df.select(*_PART_KEY, (running_count - F.col("count")).alias("start"))
    )
    part_row_number = F.row_number().over(
        Window.partitionBy(*_PART_KEY).orderBy("order")
    )
    numbered_df = join_lookup(sharded_df, part_offsets, _PART_KEY, "left").withColumn(
        "slot", F.col("start") + part_row_number - 1
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered_df.select(output_row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output as Parquet to the new directory `path`, partitioned by shard.

    Each task writes whole chunks of `rows_per_file` consecutive slots in order, and no file
    exceeds that many rows.
    """
    chunk_id = F.floor(F.col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", chunk_id).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _split_skewed_ranges(
    sharded_df: DataFrame, n_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `part` ID within their hash range, and the row `count` per part.

    A range stays in one part unless it exceeds both the average rows per task and
    `_MIN_SKEWED_RANGE_ROWS`. Skewed ranges are range-partitioned, with the input partition ID as a
    tiebreaker so that even identical rows can be split. The result is materialized before counting
    because Spark chooses the partition boundaries by sampling.
    """
    unsplit_df = sharded_df.withColumn("part", F.lit(0))
    range_counts = Lookup.of(unsplit_df.groupBy(*_PART_KEY).count())
    total_rows, max_range_rows = (
        range_counts.table.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    skew_threshold = max(total_rows // n_partitions, _MIN_SKEWED_RANGE_ROWS)
    if max_range_rows <= skew_threshold:
        return unsplit_df, range_counts.table
    is_skewed = F.col("count") > skew_threshold
    skewed_ranges = range_counts.where(is_skewed).select(*_RANGE_KEY)
    split_df = materialize(
        join_lookup(sharded_df, skewed_ranges, _RANGE_KEY, "left_semi")
        .withColumn("part", F.spark_partition_id())
        .repartitionByRange(n_partitions, "shard", "order", "part")
        .withColumn("part", F.spark_partition_id())
    )
    return (
        join_lookup(unsplit_df, skewed_ranges, _RANGE_KEY, "left_anti").unionByName(
            split_df
        ),
        range_counts.table.where(~is_skewed).unionByName(
            split_df.groupBy(*_PART_KEY).count()
        ),
    )


def _build_subtrees(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    """Build the nodes for `levels[0]`. Each node's `below` holds its children or a shard number."""
    level, *lower_levels = levels
    groups = defaultdict(list)
    for shard in shards:
        groups[getattr(shard, level)].append(shard)
    return [
        {
            "name": f"{level}:{name}",
            "weight": sum(shard.weight for shard in group),
            "below": _build_subtrees(group, lower_levels) if lower_levels else name,
        }
        for name, group in groups.items()
    ]


def _tree_type(depth: int) -> str:
    child_type = _tree_type(depth - 1) if depth > 1 else "int"
    return f"array<struct<name: string, weight: double, below: {child_type}>>"


def _select_child(key_hash: Column, children: Column) -> Column:
    """Return the `below` field of the child with the lowest weighted hash score."""

    def score_child(child: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key_hash, child["name"]), 64 - _DRAW_BITS
        )
        score = -F.log((hash_bits + 0.5) / 2.0**_DRAW_BITS) / child["weight"]
        return F.struct(score.alias("wait"), child["below"].alias("below"))

    return F.array_min(F.transform(children, score_child))["below"]
