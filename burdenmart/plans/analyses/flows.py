"""Graph analyses of patient flows from municipality of residence to municipality of treatment.

Admissions are aggregated to one row per municipality pair before any iterative algorithm runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import sum_where
from burdenmart.functions.codes import MUNICIPALITY_WIDTH, is_digits
from burdenmart.operators.graph import find_roots
from burdenmart.operators.linear import multiply, solve_fixed_point
from burdenmart.operators.rows import project_as
from burdenmart.plans.records import staged_admissions
from burdenmart.session import materialize, releases_scratch

SCORE_TOLERANCE = 1e-10
# Number of hops that scores are propagated between materialized solver iterations.
LINKS_PER_STEP = 5


@releases_scratch
def care_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each municipality to a hub by following main destinations to the root.

    A municipality's parent is the other municipality that treats the most of its residents, if that
    one treats more patients overall. Volume strictly increases along a path, so cycles can't occur.
    """
    flows = count_patient_flows(staged_admissions(spark, data_dir))
    inflows = project_as(
        _aggregate_inflow_outflow(flows), {"node": "code", "n_treated": "n_received"}
    )
    main_destinations = (
        flows.where(F.col("source") != F.col("target"))
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.min_by("target", F.struct(-F.col("n_rows"), "target")).alias(
                "destination"
            )
        )
        .join(inflows.toDF("destination", "treated_there"), "destination")
    )
    parent = F.when(F.col("treated_there") > F.col("n_treated"), F.col("destination"))
    forest = materialize(
        inflows.join(main_destinations, "node", "left").withColumn("parent", parent)
    )
    return project_as(
        forest.join(find_roots(forest), "node"),
        {
            "cd_municipio": "node",
            "n_treated": "n_treated",
            "parent_code": "parent",
            "hub_code": "root",
            "hops": F.col("hops").cast("int"),
        },
    )


@releases_scratch
def referral_hub_scores(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each municipality in the patient flow graph.

    Teleportation and the scores of dangling nodes are both distributed uniformly, so they only
    scale the result. It is enough to solve x = 1 + damping * flows(x) and normalise.
    """
    flows = count_patient_flows(staged_admissions(spark, data_dir))
    flows = flows.where(F.col("source") != F.col("target"))
    nodes = materialize(_aggregate_inflow_outflow(flows))
    weight = damping * F.col("n_rows") / F.col("n_sent")
    edges = materialize(
        flows.join(nodes, F.col("source") == F.col("code")).select(
            "source", "target", weight.alias("weight")
        )
    )
    ones = project_as(nodes, {"key": "code", "value": F.lit(1.0)})

    def propagate(
        scores: DataFrame, n_hops: int, plus: DataFrame | None = None
    ) -> DataFrame:
        for _ in range(n_hops):
            scores = multiply(edges, scores, plus)
        return scores

    scores = solve_fixed_point(
        constant=materialize(propagate(ones, LINKS_PER_STEP - 1, plus=ones)),
        step=lambda vector: propagate(vector, LINKS_PER_STEP),
        tolerance=SCORE_TOLERANCE,
    )
    return nodes.join(scores, F.col("code") == F.col("key")).select(
        F.col("code").alias("cd_municipio"),
        "n_sent",
        "n_received",
        (F.col("value") / scores.agg(F.sum("value")).scalar()).alias("score"),
    )


def count_patient_flows(admissions: DataFrame) -> DataFrame:
    """Materialize `n_rows` per municipality of residence (`source`) and of treatment (`target`)."""
    pairs = project_as(admissions, {"source": "munic_res", "target": "munic_mov"})
    is_valid = is_digits("source", MUNICIPALITY_WIDTH) & is_digits(
        "target", MUNICIPALITY_WIDTH
    )
    return materialize(
        pairs.where(is_valid)
        .groupBy("source", "target")
        .agg(F.count("*").alias("n_rows"))
    )


def _aggregate_inflow_outflow(flows: DataFrame) -> DataFrame:
    """Sum the outgoing and incoming admissions for each source or target municipality `code`."""
    return (
        flows.unpivot("n_rows", ["source", "target"], "end", "code")
        .groupBy("code")
        .agg(
            sum_where("n_rows", F.col("end") == "source").alias("n_sent"),
            sum_where("n_rows", F.col("end") == "target").alias("n_received"),
        )
    )
