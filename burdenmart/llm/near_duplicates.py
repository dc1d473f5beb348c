"""Near-duplicate detection using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Sketch every document and collapse identical texts into one node, so exact duplicates add no
   further cost.
2. Bucket nodes whose registers match in a band. Only nodes that share a bucket are candidates.
3. Pack candidates into size-bounded blocks that co-locate similar nodes. One task compares each
   block, checking for a shared band, then estimated similarity, then exact Jaccard similarity.
4. When a bucket spans several blocks, its nodes probe the other blocks, covering more blocks in
   each pass. A node skips blocks whose candidates it is already connected to, so a very large
   cluster is mostly resolved in the first pass and only its unconnected nodes need every pass.

Every candidate pair is covered without materializing the pairs: each task emits at most one edge
per input node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm import hyperminhash
from burdenmart.llm.batches import apply_arrow_udf, lengths_to_offsets, sum_segments
from burdenmart.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    filter_by_document_keys,
    text_or_empty,
)
from burdenmart.llm.hyperminhash import REGISTER_BYTES, NUM_REGISTERS
from burdenmart.operators.graph import connected_components
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.session import materialize, scratch_scope

_MAX_BAND_WIDTH = 6
_MAX_FALSE_NEGATIVE_RATE = 1e-5
_ESTIMATE_MARGIN_STDDEVS = 7
_MIN_NODE_WEIGHT = 2000
_INITIAL_PASS_SPAN = 16
_PASS_SPAN_GROWTH = 8
_POOLED_FRACTION = 1 / 8
_MAX_BYTES_PER_BLOCK_NODE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match if their shingle Jaccard similarity >= `percent` / 100.

    `block_shingles` bounds the number of shingles compared per task, counting a fixed overhead of
    2,000 shingles per text. It affects performance only, not results.
    """

    percent: int = 80
    shingle_words: int = 5
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.block_shingles) < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def band_width(self) -> int:
        """The most registers per band that meet the false negative rate limit, or 1 if none do."""
        widths = range(_MAX_BAND_WIDTH, 1, -1)
        return next(
            (
                width
                for width in widths
                if self.miss_chance(width) <= _MAX_FALSE_NEGATIVE_RATE
            ),
            1,
        )

    def miss_chance(self, band_width: int) -> float:
        """Return the probability that two texts exactly at the threshold share no band."""
        return (1 - (self.percent / 100) ** band_width) ** (NUM_REGISTERS // band_width)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id`, `kept` and `text_digest` for each row of `docs`.

    `component_id` is the minimum id in the document's connected component, and `kept` flags that
    representative. Every match is verified against the full sets of 64-bit shingle hashes,
    regardless of size. The false negative rate is 3e-6 at exactly 80% similarity and 2e-9 at 85%.

    Texts that are null or contain no words have no shingles and never match. Rows with the same id
    and text count as one document and get the same result. A shared id alone does not link
    different texts, and ties within a component keep the minimum digest. Null ids sort last. Other
    input columns are ignored, and empty input produces empty output.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        keyed_docs = docs.select(
            *document_key(id_col, text_col), text_or_empty(text_col).alias("text")
        )
        sketches = materialize(_sketch_documents(keyed_docs, config))
        nodes = materialize(_build_text_nodes(sketches))
        components = _cluster_nodes(keyed_docs, nodes, config)
        representatives = Lookup.of(_select_representatives(nodes, components))
        joined = join_lookup(
            sketches.drop("registers"), representatives, ["digest"], "left"
        )
        is_singleton = F.isnull("leader_digest")
        is_representative = F.equal_null("id", "leader_id") & (
            F.col("digest") == F.col("leader_digest")
        )
        return persist_result(
            joined.select(
                F.col("id").alias(id_col),
                "n_shingles",
                F.when(is_singleton, F.col("id"))
                .otherwise(F.col("leader_id"))
                .alias("component_id"),
                (is_singleton | is_representative).alias("kept"),
                F.col("digest").alias("text_digest"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs` to one row per `find_near_duplicates` component, keeping all columns.

    If several rows share the representative's id and text, an arbitrary one is kept.
    """
    components = find_near_duplicates(docs, config, id_col, text_col)
    key_counts = (
        components.groupBy(id_col, "text_digest", "kept")
        .count()
        .toDF(*DOCUMENT_KEY, "kept", "n")
    )
    duplicate_keys = Lookup.of(
        key_counts.where(~F.col("kept") | (F.col("n") > 1)).drop("n")
    )
    unique_docs = filter_by_document_keys(
        docs, duplicate_keys, "left_anti", id_col, text_col
    )
    repeated_representatives = duplicate_keys.where(F.col("kept"))
    if repeated_representatives.table.isEmpty():
        return unique_docs
    exact_duplicates = filter_by_document_keys(
        docs, repeated_representatives, "left_semi", id_col, text_col
    )
    keyed_rows = exact_duplicates.select(
        F.struct("*").alias("row"), *document_key(id_col, text_col)
    )
    return unique_docs.union(keyed_rows.dropDuplicates(DOCUMENT_KEY).select("row.*"))


def _sketch_documents(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = hyperminhash.build_shingle_sets(texts, config.shingle_words)
        sizes = pa.array([len(hashes) for hashes in shingle_sets], pa.int64())
        registers = pa.array(
            [row.tobytes() for row in hyperminhash.build_sketches(shingle_sets)],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [sizes, registers], ["n_shingles", "registers"]
        )

    sketch = apply_arrow_udf(
        sketch_batch, "struct<n_shingles: bigint, registers: binary>", "text"
    )
    return keyed_docs.select(*DOCUMENT_KEY, sketch.alias("sketch")).select(
        *DOCUMENT_KEY, "sketch.*"
    )


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct text with shingles. Node ids are unstable until materialized."""
    return (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _cluster_nodes(
    keyed_docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> Lookup:
    """Return the `component` of every `node` that is connected to a node with a smaller id."""
    members = materialize(_find_candidate_buckets(nodes, config.band_width))
    node_blocks = Lookup.of(_pack_blocks(members, nodes, config.block_shingles))
    members = join_lookup(members, node_blocks.select("node", "block"), ["node"])
    texts = join_lookup(
        keyed_docs,
        node_blocks.select(*DOCUMENT_KEY, "node"),
        DOCUMENT_KEY,
        null_safe=True,
    )
    texts = materialize(texts.select("node", "text").distinct())

    bucket_spans = Lookup.of(
        members.groupBy("bucket")
        .agg(F.count_distinct("block").alias("span"))
        .where("span > 1")
    )
    max_span = bucket_spans.table.agg(F.max("span")).first()[0] or 0
    members = join_lookup(members, bucket_spans, ["bucket"])

    components = None
    for slot_range in _iter_pass_ranges(max_span):
        probes = materialize(_visits(members, components, slot_range))
        assignments = _assign_comparison_tasks(
            node_blocks, probes, config.block_shingles, hosts_ask=components is None
        )
        edges = (
            assignments.join(texts, "node")
            .groupBy("block", "sitting")
            .applyInArrow(
                lambda table: _verify_candidate_pairs(table, config),
                "a bigint, b bigint",
            )
        )
        if components is not None:
            edges = edges.union(components.table)
        components = Lookup.of(connected_components(edges))
    return components


def _find_candidate_buckets(nodes: DataFrame, band_width: int) -> DataFrame:
    """Return the members of each multi-node LSH bucket, with its minimum node id as `hub`."""
    band = F.col("band")
    band_bytes = band_width * REGISTER_BYTES
    bands = F.sequence(F.lit(0), F.lit(NUM_REGISTERS // band_width - 1))
    bucket = F.xxhash64(
        band, F.substring("registers", band * band_bytes + 1, band_bytes)
    )
    members = nodes.withColumn("band", F.explode(bands)).select(
        "node", bucket.alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    return join_lookup(
        members, Lookup.of(bucket_stats.where("n > 1").drop("n")), ["bucket"]
    )


def _pack_blocks(members: DataFrame, nodes: DataFrame, capacity: int) -> DataFrame:
    """Assign each candidate node to a `block`, returning it with its `weight` and document key.

    Nodes are grouped by their minimum `hub` (the `family` column). Large groups are
    hash-partitioned into dedicated blocks and small groups are pooled into shared ones, so each
    block's total weight is roughly `capacity`.
    """
    weight = F.col("n_shingles") + _MIN_NODE_WEIGHT
    weighted_nodes = materialize(
        members.groupBy("node")
        .agg(F.min("hub").alias("family"))
        .join(nodes.select("node", *DOCUMENT_KEY, weight.alias("weight")), "node")
    )
    n_shared_blocks = (
        weighted_nodes.agg(F.sum("weight")).first()[0] or 0
    ) // capacity + 1
    group_sizes = weighted_nodes.groupBy("family").agg(
        (F.sum("weight") / capacity).alias("fill")
    )
    large_groups = Lookup.of(group_sizes.where(F.col("fill") > _POOLED_FRACTION))
    dedicated_block = F.xxhash64("family", _hash_bucket(F.ceil("fill"), "node"))
    block = F.when(
        F.isnull("fill"), _hash_bucket(F.lit(n_shared_blocks), "family")
    ).otherwise(dedicated_block)
    return join_lookup(weighted_nodes, large_groups, ["family"], "left").select(
        "node", *DOCUMENT_KEY, "weight", block.alias("block")
    )


def _iter_pass_ranges(max_span: int) -> Iterator[range]:
    """Yield growing slot ranges, one per pass, that together cover a `max_span`-block bucket."""
    slot_range = range(_INITIAL_PASS_SPAN)
    yield slot_range
    while slot_range.stop < max_span:
        slot_range = range(slot_range.stop, slot_range.stop * _PASS_SPAN_GROWTH)
        yield slot_range


def _visits(members: DataFrame, components: Lookup | None, turns: range) -> DataFrame:
    """Return the cross-block probes for one pass as (`node`, target `block`) pairs.

    Each block in a bucket is hashed to a slot below the bucket's span, and this pass covers the
    slots in `turns`. A node probes a block if it contains a member of the same bucket from another
    component. Nodes already connected to the bucket's `hub` don't probe: of any two nodes in
    different components, at least one is not connected to the hub, and its probe covers the pair.
    """
    for column in ("node", "hub"):
        label = F.col(column)
        if components is not None:
            members = join_lookup(
                members, components.rename({"node": column}), [column], "left"
            )
            label = F.coalesce("component", column)
        members = members.withColumn(f"{column}_label", label).drop("component")

    slot = _hash_bucket(F.col("span"), "block")
    uniform_label = F.when(
        F.min("node_label") == F.max("node_label"), F.min("node_label")
    )
    target_blocks = materialize(
        members.where(slot.between(turns.start, turns.stop - 1))
        .groupBy("bucket", F.floor(slot / _INITIAL_PASS_SPAN).alias("batch"), "block")
        .agg(uniform_label.alias("sole_label"))
        .groupBy("bucket", "batch")
        .agg(F.collect_list(F.struct("block", "sole_label")).alias("hosts"))
    )
    n_targets = target_blocks.agg(F.sum(F.size("hosts"))).first()[0] or 0
    probe_nodes = members.where(F.col("node_label") != F.col("hub_label"))
    blocks_to_probe = F.filter(
        "hosts",
        lambda target: (target["block"] != F.col("block"))
        & ~F.equal_null(target["sole_label"], "node_label"),
    )
    return (
        join_lookup(
            probe_nodes,
            Lookup(target_blocks, n_targets * _MAX_BYTES_PER_BLOCK_NODE),
            ["bucket"],
        )
        .groupBy("node", "batch")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(blocks_to_probe["block"]))).alias(
                "blocks"
            )
        )
        .select("node", F.explode("blocks").alias("block"))
        .distinct()
    )


def _assign_comparison_tasks(
    node_blocks: Lookup, probes: DataFrame, capacity: int, hosts_ask: bool
) -> DataFrame:
    """Assign nodes to comparison tasks keyed by `block` and a salt (`sitting`).

    Probe nodes (`asks`) are hash-partitioned across the salts, and the block's own nodes, the build
    side (`hosts`), are replicated to every salt. If `hosts_ask` is set, build nodes are also
    compared with each other in salt 0.
    """
    probe_side = join_lookup(probes, node_blocks.select("node", "weight"), ["node"])
    salt_counts = Lookup.of(
        probe_side.groupBy("block").agg(F.ceil(F.sum("weight") / capacity).alias("n"))
    )
    probe_side = (
        join_lookup(probe_side, salt_counts, ["block"])
        .withColumn("sitting", _hash_bucket(F.col("n"), "node", "block"))
        .withColumns({"hosts": F.lit(False), "asks": F.lit(True)})
    )
    build_side = (
        join_lookup(
            node_blocks.table, salt_counts, ["block"], "left" if hosts_ask else "inner"
        )
        .withColumn(
            "sitting", F.explode(F.sequence(F.lit(0), F.coalesce("n", F.lit(1)) - 1))
        )
        .withColumns(
            {"hosts": F.lit(True), "asks": (F.col("sitting") == 0) & hosts_ask}
        )
    )
    columns = ["block", "sitting", "node", "hosts", "asks"]
    return build_side.select(columns).union(probe_side.select(columns))


def _hash_bucket(n_buckets: Column, *by: str) -> Column:
    return F.pmod(F.xxhash64(*by), n_buckets)


def _verify_candidate_pairs(task_rows: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each probe node with the build nodes sorted before it.

    Returns edges linking matched nodes to the minimum node of their component within this task.
    """
    task_rows = task_rows.sort_by([("hosts", "descending"), ("node", "ascending")])
    n_build_nodes = int(task_rows["hosts"].to_numpy().sum())
    batch = _ComparisonBatch(task_rows["text"].combine_chunks(), config)
    nodes = task_rows["node"].to_numpy()
    labels = nodes.copy()
    for probe in np.flatnonzero(task_rows["asks"].to_numpy()):
        unconnected = np.flatnonzero(
            labels[: min(probe, n_build_nodes)] != labels[probe]
        )
        candidates = batch.likely_links(probe, unconnected)
        chunk_size = 2
        while len(candidates):
            matches = batch.true_links(probe, candidates[:chunk_size])
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            remaining = candidates[chunk_size:]
            candidates = remaining[labels[remaining] != labels[probe]]
            chunk_size = chunk_size * 8
    is_relabelled = labels != nodes
    return pa.table({"a": nodes[is_relabelled], "b": labels[is_relabelled]})


class _ComparisonBatch:
    """Sketches and full shingle sets for the texts in one task, indexed by position."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig) -> None:
        shingle_sets = hyperminhash.build_shingle_sets(texts, config.shingle_words)
        self._percent = config.percent
        self._sizes = np.array([len(hashes) for hashes in shingle_sets])
        self._registers = hyperminhash.build_sketches(shingle_sets)
        width = config.band_width
        bands = self._registers[:, : NUM_REGISTERS // width * width].copy()
        _, band_ids = np.unique(
            bands.view(f"V{width * REGISTER_BYTES}"), return_inverse=True
        )
        self._bands = band_ids.reshape(len(shingle_sets), -1).astype(np.int32)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, lengths_to_offsets(self._sizes)[1:-1])
        self._is_marked = np.zeros(len(unique_shingles), bool)

    def likely_links(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Prefilter candidates by shared band and estimated similarity, most similar first."""
        candidates = candidates[
            (self._bands[candidates] == self._bands[probe]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        estimate, n_buckets = hyperminhash.estimate_jaccard(
            self._registers[probe],
            self._sizes[probe],
            self._registers[candidates],
            self._sizes[candidates],
        )
        threshold = self._percent / 100
        stddev = np.sqrt(threshold * (1 - threshold) / n_buckets)
        may_match = (
            estimate >= threshold - _ESTIMATE_MARGIN_STDDEVS * stddev - 1 / n_buckets
        )
        return candidates[may_match][np.argsort(-estimate[may_match])]

    def true_links(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to `probe` meets the threshold."""
        self._is_marked[self._sets[probe]] = True
        is_shared = self._is_marked[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._is_marked[self._sets[probe]] = False
        intersection_sizes = sum_segments(
            is_shared, lengths_to_offsets(self._sizes[candidates])
        )
        union_sizes = self._sizes[probe] + self._sizes[candidates] - intersection_sizes
        return candidates[100 * intersection_sizes >= self._percent * union_sizes]


def _select_representatives(nodes: DataFrame, components: Lookup) -> DataFrame:
    """Map each `digest` with exact or near duplicates to its component's representative key."""
    labelled_nodes = join_lookup(
        nodes.drop("registers"), components, ["node"], "left"
    ).withColumn("component", F.coalesce("component", "node"))
    min_key = F.min(F.struct(F.isnull("id"), "id", "digest"))
    representatives = (
        labelled_nodes.groupBy("component")
        .agg(min_key.alias("first"), F.sum("n_copies").alias("n"))
        .where("n > 1")
        .selectExpr(
            "component", "first.id AS leader_id", "first.digest AS leader_digest"
        )
    )
    return join_lookup(
        labelled_nodes, Lookup.of(representatives), ["component"]
    ).select("digest", "leader_id", "leader_digest")
