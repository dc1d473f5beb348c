"""Mortality risk and cost models for admissions, trained on the years before the holdout period.

Both models aggregate the records in a single pass and are fitted on the per-group sums, so the
cost of fitting doesn't grow with the number of records.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.codes import diagnosis_category
from burdenmart.functions.labels import SEXES, decode_sex, disease_group
from burdenmart.operators.joins import Lookup, join_lookup
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import filter_to_study, staged_admissions
from burdenmart.session import materialize, releases_scratch
from burdenmart.study import SMOKING, Study

HELD_OUT_YEARS = 2
# Ages above MAX_AGE are placeholders. They are flagged and imputed with TYPICAL_AGE.
MAX_AGE = 120
TYPICAL_AGE = 65
# Smoothing strength: the row count at which a category or disease group weighs as much as its prior.
DEATH_PRIOR_ROWS = 100
COST_PRIOR_ROWS = 3
# Clipping bounds that keep predictions finite and positive, and probabilities below 1.
MAX_LOG_ODDS = 20.0
MAX_LOG_COST = 25.0


@dataclass(frozen=True)
class CategoryMeans:
    """Target means per diagnosis category, smoothed towards the disease group and global means."""

    by_category: Lookup
    by_disease: dict[str, float]
    overall: float
    study: Study

    @classmethod
    def fit(cls, sums: DataFrame, prior_rows: int, study: Study) -> CategoryMeans:
        """Fit on materialized aggregates with `category`, `n_rows` and the target sum `total`."""
        sums = sums.withColumn("disease", disease_group("category", study.rules))
        diseases = (
            sums.groupBy("disease").agg(F.sum("n_rows"), F.sum("total")).collect()
        )
        overall = sum(total for *_, total in diseases) / max(
            sum(n for _, n, _ in diseases), 1
        )
        by_disease = {
            name: (total + prior_rows * overall) / (n + prior_rows)
            for name, n, total in diseases
        }
        prior = _look_up(F.col("disease"), by_disease, overall)
        mean = (F.sum("total") + prior_rows * prior) / (F.sum("n_rows") + prior_rows)
        means = sums.groupBy("category", "disease").agg(mean.alias("category_mean"))
        return cls(Lookup.of(means.drop("disease")), by_disease, overall, study)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add `category_mean`, falling back to the disease group mean for unseen categories."""
        disease = disease_group("category", self.study.rules)
        mean = F.coalesce(
            "category_mean", _look_up(disease, self.by_disease, self.overall)
        )
        joined = join_lookup(df, self.by_category, ["category"], "left")
        return joined.withColumn("category_mean", mean)


@releases_scratch
def death_risk_model(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Predict mortality risk for each combination of category, age and sex in the last two years.

    The model is a logistic regression on the category's smoothed death rate, age and sex.
    """
    group_keys = ["category", "nu_idade", "desc_sexo"]
    group_counts = materialize(
        _prepare_diagnosed_admissions(staged_admissions(spark, data_dir), study)
        .where(F.col("death_flag").isin(0, 1))
        .withColumn("desc_sexo", decode_sex("sexo"))
        .groupBy("is_held_out", *group_keys)
        .agg(F.count("*").alias("n_rows"), F.sum("death_flag").alias("deaths"))
    )
    training = group_counts.where(~F.col("is_held_out")).withColumn(
        "total", F.col("deaths")
    )
    rates = CategoryMeans.fit(training, DEATH_PRIOR_ROWS, study)
    rate = _clip(F.col("category_mean"), 1e-6, 1 - 1e-6)
    sex_indicators = (
        (F.col("desc_sexo") == sex).cast("double") for sex in SEXES.values()
    )
    features = [F.log(rate / (1 - rate)), *_age_features(), *sex_indicators]
    if 0 < rates.overall < 1:
        log_odds = _fit_log_odds(rates.attach(training), features)
    else:
        log_odds = features[0]
    risk = 1 / (1 + F.exp(-_clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))
    holdout = rates.attach(group_counts.where("is_held_out"))
    return holdout.select(*group_keys, "n_rows", "deaths", risk.alias("risk"))


def cost_model(
    spark: SparkSession, data_dir: str, *, study: Study = SMOKING
) -> DataFrame:
    """Predict the cost of each admission in the last two years, including those missing a cost.

    Log cost is modelled as a per-category intercept plus shared slopes for length of stay, age and
    year. Slopes are estimated from within-category variation, and intercepts from the residuals.
    """
    admissions = _prepare_diagnosed_admissions(
        staged_admissions(spark, data_dir), study
    ).where(F.col("stay_days") >= 0)
    log_stay = F.log1p("stay_days")
    features = [
        log_stay,
        F.least(log_stay, F.log1p(F.lit(60))),
        *_age_features(),
        (F.col("nu_ano") - study.last_year).cast("double"),
    ]
    training = admissions.where(~F.col("is_held_out") & (F.col("gross_cost") > 0))
    moments = materialize(
        _moments_by_category(training, [*features, F.log("gross_cost")])
    )
    slopes = _fit_within_category_slopes(moments, len(features))
    sums = [F.get("sums", index) for index in range(len(features) + 1)]
    residuals = moments.withColumn("total", sums[-1] - _dot(sums[:-1], slopes))
    intercepts = CategoryMeans.fit(residuals, COST_PRIOR_ROWS, study)
    log_cost = _clip(
        F.col("category_mean") + _dot(features, slopes), -MAX_LOG_COST, MAX_LOG_COST
    )
    output_columns = [
        "n_aih",
        "category",
        "stay_days",
        "nu_idade",
        "nu_ano",
        "gross_cost",
    ]
    holdout = intercepts.attach(admissions.where("is_held_out"))
    return holdout.select(*output_columns, F.exp(log_cost).alias("predicted_cost"))


def _prepare_diagnosed_admissions(admissions: DataFrame, study: Study) -> DataFrame:
    return drop_null_keys(
        filter_to_study(admissions, study), ["diag_princ"]
    ).withColumns(
        {
            "category": diagnosis_category("diag_princ"),
            "is_held_out": F.col("nu_ano") > study.last_year - HELD_OUT_YEARS,
        }
    )


def _age_features() -> list[Column]:
    is_placeholder = F.col("nu_idade") > MAX_AGE
    scaled_age = F.when(is_placeholder, 0.0).otherwise(
        (F.col("nu_idade") - TYPICAL_AGE) / 10
    )
    return [scaled_age, is_placeholder.cast("double")]


def _fit_log_odds(group_counts: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression and return its log-odds expression.

    Each group contributes two weighted examples: one for deaths and one for survivors.
    """
    survivors = F.col("n_rows") - F.col("deaths")
    outcomes = F.stack(F.lit(2), F.lit(1.0), F.col("deaths"), F.lit(0.0), survivors)
    examples = group_counts.select(
        array_to_vector(F.array(*features)).alias("features"),
        outcomes.alias("label", "weight"),
    ).where(F.col("weight") > 0)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(
        materialize(examples)
    )
    return _dot(features, model.coefficients.toArray()) + model.intercept


def _moments_by_category(df: DataFrame, variables: list[Column]) -> DataFrame:
    """Compute the row count, variable sums and sums of pairwise products for each category."""
    values = df.select(
        "category", *(v.alias(f"x{index}") for index, v in enumerate(variables))
    )
    columns = [F.col(name) for name in values.columns[1:]]
    products = (F.sum(a * b) for a, b in combinations_with_replacement(columns, 2))
    return values.groupBy("category").agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.sum, columns)).alias("sums"),
        F.array(*products).alias("products"),
    )


def _fit_within_category_slopes(moments: DataFrame, n_features: int) -> np.ndarray:
    """Regress the last variable on the others, all centred within their category."""
    pairs = list(combinations_with_replacement(range(n_features + 1), 2))
    centred_products = (
        F.sum(
            F.get("products", index)
            - F.get("sums", i) * F.get("sums", j) / F.col("n_rows")
        )
        for index, (i, j) in enumerate(pairs)
    )
    scatter = np.zeros((n_features + 1, n_features + 1))
    for (i, j), value in zip(pairs, moments.agg(*centred_products).first()):
        scatter[i, j] = scatter[j, i] = value or 0.0
    # A ridge penalty of 1 gives zero-variance features a slope of 0.
    return np.linalg.solve(scatter[:-1, :-1] + np.eye(n_features), scatter[:-1, -1])


def _look_up(key: Column, mapping: dict[str, float], default: float) -> Column:
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(
        F.try_element_at(map_col.cast("map<string,double>"), key), F.lit(default)
    )


def _dot(columns: list[Column], weights: np.ndarray) -> Column:
    return sum(
        column * float(weight) for column, weight in zip(columns, weights, strict=True)
    )


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
