"""Forest roots and connected components, computed with iterative, materialized joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.session import materialize

_MAX_DOUBLINGS = 40


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each node's `root` and the number of `hops` to it, given (node, parent) rows.

    A root has a null parent or no row of its own. Uses pointer jumping: each iteration replaces a
    node's ancestor with that ancestor's ancestor, so a path of length n takes about log2(n)
    iterations.
    """
    is_root = F.isnull("parent")
    paths = Lookup.of(
        forest.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            (~is_root).cast("bigint").alias("hops"),
            is_root.alias("settled"),
        )
    )
    aliases = {
        "node": "root",
        "root": "next_root",
        "hops": "next_hops",
        "settled": "next_settled",
    }
    for _ in range(_MAX_DOUBLINGS):
        extended_paths = materialize(
            join_lookup(paths.table, paths.rename(aliases), ["root"], "left").select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
                F.coalesce("next_settled", F.lit(True)).alias("settled"),
            )
        )
        if extended_paths.where(~F.col("settled")).isEmpty():
            return extended_paths.drop("settled")
        paths = Lookup.of_stored(extended_paths)
    raise ValueError("the parent links contain a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given undirected edges (a, b).

    A component is labelled by its smallest node, which is omitted from the output. Each iteration
    links every node to its smallest lower-valued neighbour, contracts each resulting tree into its
    root and keeps only the edges between trees, so the graph shrinks on every iteration.
    """
    labels = edges.where(F.lit(False)).select("a", "b").toDF("node", "component")
    while True:
        edges = materialize(
            edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            return labels
        forest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = Lookup.of_stored(find_roots(forest).select("node", "root"))
        edges = _replace_with_root(_replace_with_root(edges, "a", roots), "b", roots)
        labels = _replace_with_root(labels, "component", roots).unionByName(
            roots.table.withColumnRenamed("root", "component")
        )


def _replace_with_root(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    joined = join_lookup(df, roots.rename({"node": column}), [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(*df.columns)
