"""Queries that apply each corpus operator to a full table with production settings.

Each query takes a SparkSession and a directory containing the tables as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.chosen_path import cluster_by_jaccard
from gaugecast.llm.licenses import scan_licenses
from gaugecast.llm.line_runs import drop_common_lines
from gaugecast.llm.mixing import calibrate, add_sampling_columns
from gaugecast.llm.multi_index import find_nearest_neighbours
from gaugecast.llm.packing import pack_documents
from gaugecast.llm.quality import QualityModel, fit_quality_model, score_quality
from gaugecast.llm.sorted_projections import cosine_classes
from gaugecast.llm.topics import length_and_topic
from gaugecast.llm.url_filter import UrlRule, classify_urls
from gaugecast.scratch import materialize

SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_by_jaccard(_read_table(spark, data_dir, "documents"))


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw.

    The sample targets half the tokens, with a more uniform distribution over source, language and topic.
    """
    docs_df = _read_table(spark, data_dir, "documents").withColumn(
        "profile", length_and_topic(spark)
    )
    profiles_df = materialize(docs_df.select("doc_id", "source", "lang", "profile.*"))
    return add_sampling_columns(profiles_df, calibrate(profiles_df))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the 1,024-token sequences, with a checksum of its token ids."""
    return segment_checksums(pack_documents(_read_table(spark, data_dir, "documents")))


def segment_checksums(segments_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed segment's metadata and the CRC-32 of its token ids, followed by `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the 20% holdout set."""
    docs_df = _read_table(spark, data_dir, "documents")
    scored_df = score_quality(docs_df, train_quality_model(docs_df, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_model(docs_df: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on the labelled documents, excluding the holdout set."""
    return fit_quality_model(
        docs_df,
        _read_table(docs_df.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours, among all vectors, of every vector whose id is divisible by 100."""
    vectors_df = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 100 == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the terms in its URL."""
    classified_df = classify_urls(_read_table(spark, data_dir, "pages"), SITE_RULES)
    terms = F.concat_ws(" ", "strict_terms", "soft_terms").alias("terms")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and edge count within its label, at cosine similarity 0.98."""
    return cosine_classes(_read_table(spark, data_dir, "embeddings"), within=["label"])


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents, and return each document's line counts and cleaned-text digest."""
    cleaned_df = drop_common_lines(_read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per licence match, with its coverage and span. A document with no match gets a row of nulls."""
    return scan_licenses(_read_table(spark, data_dir, "documents")).select(
        "doc_id", F.inline_outer("licenses")
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
