"""Star schema checks: referential integrity, join fan-out and population coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import ratio, sum_where
from burdenmart.operators.lookups import PERIOD_COLUMNS
from burdenmart.operators.rows import project_as, union_batches
from burdenmart.plans.records import staged_admissions, read_staged_population
from burdenmart.plans.reports import measures as m
from burdenmart.plans.warehouse.facts import eligible_admissions
from burdenmart.plans.warehouse.members import facility_members, locality_members
from burdenmart.plans.warehouse.serving import built_store
from burdenmart.plans.warehouse.star import open_star
from burdenmart.session import create_small_df
from burdenmart.sources.store import Store
from burdenmart.sources.tables import FACTS, Table, get_fact_dimensions
from burdenmart.study import SMOKING, Study


class StarSchemaIntegrityError(RuntimeError):
    """A fact table has orphaned foreign keys, or a dimension has duplicate keys."""


def star_integrity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    study: Study = SMOKING,
) -> DataFrame:
    """Check the stored star schema's referential integrity, failing on orphaned or duplicate keys.

    Unreferenced dimension members are also counted, but they are not an error.
    """
    store = built_store(spark, data_dir, store_dir, study)
    counts = union_batches(_key_match_counts(store, fact) for fact in FACTS)
    counts_by_relationship = {
        (row.fact_name, row.dimension_name): row for row in counts.collect()
    }
    violations = [
        row
        for row in counts_by_relationship.values()
        if row.n_orphans or row.n_repeated_keys
    ]
    if violations:
        raise StarSchemaIntegrityError(f"broken links in {store.root}: {violations}")
    relationships = [
        (fact.name, dimension.name)
        for fact in FACTS
        for dimension in get_fact_dimensions(fact)
    ]
    rows = [
        counts_by_relationship.get(pair, (*pair, 0, 0, 0, 0, 0))
        for pair in relationships
    ]
    return create_small_df(spark, rows, counts.schema)


def dimension_fanout_audit(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """List municipality and facility codes with multiple members, and the resulting fan-out."""
    staged = staged_admissions(spark, data_dir)
    census = read_staged_population(spark, data_dir)
    join_keys = ["dimension_name", "code"]
    dimensions = {
        "locality": locality_members(staged, census),
        "facility": facility_members(staged, census),
    }
    duplicate_codes = (
        union_batches(
            project_as(df, {"dimension_name": F.lit(name), "code": df.columns[0]})
            for name, df in dimensions.items()
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_members"))
        .where(F.col("n_members") > 1)
    )
    admission_counts = (
        eligible_admissions(staged, study)
        .withColumnsRenamed({df.columns[0]: name for name, df in dimensions.items()})
        .unpivot([], list(dimensions), *join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        duplicate_codes.join(admission_counts, join_keys, "left")
        .fillna(0, ["n_rows"])
        .withColumn("extra_rows", F.col("n_rows") * (F.col("n_members") - 1))
    )


def population_coverage(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Count admissions whose municipality and month have no population estimate, by state and year.

    They inflate rates by contributing to the numerator but not the denominator.
    """
    star = open_star(spark, data_dir, study)
    grain = ["no_uf", "cd_municipio", *PERIOD_COLUMNS]
    is_missing_population = F.isnull("person_years")
    return (
        m.drill_across(star, grain, [m.total_admissions, m.person_years])
        .groupBy("no_uf", "nu_ano", "cd_municipio")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum(F.when(is_missing_population, F.col("admissions"))).alias(
                "uncovered"
            ),
        )
        .groupBy("no_uf", "nu_ano")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.zeroifnull(F.sum("uncovered")).alias("uncovered_admissions"),
            F.count("*").alias("n_municipalities"),
            F.count("uncovered").alias("n_uncovered"),
        )
        .withColumn("uncovered_share", ratio("uncovered_admissions", "admissions"))
    )


def _key_match_counts(store: Store, fact: Table) -> DataFrame:
    """Count fact rows and members per dimension key in one pass, then summarise by dimension."""
    dimensions = get_fact_dimensions(fact)
    foreign_keys = project_as(
        store.read(fact), {d.name: d.fact_key for d in dimensions}
    )
    fact_keys = foreign_keys.unpivot([], None, "dimension_name", "key").withColumn(
        "row", F.lit(1)
    )
    dimension_keys = (
        project_as(
            store.read(dimension),
            {
                "dimension_name": F.lit(dimension.name),
                "key": dimension.key,
                "member": F.lit(1),
            },
        )
        for dimension in dimensions
    )
    n_fact_rows = F.col("rows")
    n_members = F.col("members")
    is_matched = F.isnotnull("key") & (n_fact_rows > 0) & (n_members > 0)
    return (
        union_batches([fact_keys, *dimension_keys])
        .groupBy("dimension_name", "key")
        .agg(F.count("row").alias("rows"), F.count("member").alias("members"))
        .groupBy(F.lit(fact.name).alias("fact_name"), "dimension_name")
        .agg(
            F.sum(n_fact_rows).alias("n_fact_rows"),
            F.sum(n_members).alias("n_members"),
            sum_where(n_members, ~is_matched).alias("n_unused"),
            sum_where(n_fact_rows, ~is_matched).alias("n_orphans"),
            F.count_if(F.isnotnull("key") & (n_members > 1)).alias("n_repeated_keys"),
        )
    )
