"""Jobs that run the text operators on a data directory, each a function of (spark, data_dir).

The directory contains `documents` (doc_id, text, lang) and, for some jobs, `labels` (doc_id,
quality), `benchmark` (item_id, text) or `embeddings` (vec_id, embedding). The jobs return audit
tables with one narrow row per document. Large results such as token ids are reported as SHA-256
digests, so that two runs or two tools can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.llm.bpe import BytePairTokenizer
from burdenmart.llm.columns import text_or_empty
from burdenmart.llm.decontamination import find_contamination
from burdenmart.llm.language_id import train_language_model
from burdenmart.llm.licenses import scan_licenses
from burdenmart.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from burdenmart.llm.neighbours import build_index, find_nearest_neighbours
from burdenmart.llm.quality import QUALITY_THRESHOLD, quality_score, train_quality_model
from burdenmart.llm.rule_ensemble import RuleEnsemble
from burdenmart.llm.secret_scan import BASE_RULES, SecretScanner
from burdenmart.llm.sharding import assign_shards, build_uniform_layout, shard_for_key

NUM_SHARDS = 16
NEAR_DUPLICATE_PERCENT = 85
QUERY_ID_MODULUS = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of the documents held out from training, based on a checksum of `doc_id`."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality rule ensemble on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and bytes."""
    round_trip = BytePairTokenizer.load().round_trip("text")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        _array_size("coded.ids").alias("n_tokens"),
        _array_digest(F.col("coded.ids").cast("array<string>"), " ").alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items by 10-gram overlap."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _array_digest(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% shingle similarity and mark each group's lowest id as `kept`."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, SimilarityConfig(NEAR_DUPLICATE_PERCENT))
    return groups.withColumn("kept", F.equal_null("doc_id", "component_id")).drop(
        "text_digest"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in 16 shards, and its shard after a 17th adds a new region.

    `law` is 'key': placement depends only on the id and the shard count, not on sizes or other
    rows. `size` is the text's UTF-8 byte length plus a separator; null text counts as empty.
    """
    text_bytes = text_or_empty("text").cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest, build_uniform_layout(NUM_SHARDS)).select(
        *manifest.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", build_uniform_layout(NUM_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label; `held_out` rows measure generalisation."""
    score = quality_score("text", fit_quality_model(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_nearest_neighbours(build_index(vectors), queries, k=5)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with the count and position range of base phrase matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = docs.select("doc_id", scan_licenses("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
    base_hits = F.filter("detections", lambda detection: detection["is_base"])
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size(base_hits).alias("n_base"),
        F.array_min(base_hits["start"]).alias("first_word"),
        F.array_max(base_hits["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_hits["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest for base kinds."""
    docs = read_table(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return docs.select("doc_id", SecretScanner().find("text").alias("found")).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _array_digest(format_spans(filter_by_kind(*base_kinds)), ",").alias(
            "base_sha256"
        ),
        F.array_join(format_spans("found"), ",").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language; `held_out` rows measure generalisation."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_model(docs.where(~is_held_out())).predict("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("bigint")


def _array_digest(strings: Column, separator: str) -> Column:
    return F.sha2(F.array_join(strings, separator), 256)
