"""Queries that ingest reviews from scraped items and source files, and publish them to a topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, parse_json, variant_get

from reviewsift.operators import items
from reviewsift.plans import collection, datasets
from reviewsift.session import new_scratch_path
from reviewsift.sources import deliveries
from reviewsift.sources.tables import read_table, read_text_table
from reviewsift.sources.topics import FolderTopic, publish
from reviewsift.streaming import messages

log = logging.getLogger(__name__)


def collect_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, store and publish the scraped items for each listed product, and return per-product counts."""
    output = new_scratch_path(spark, "collection")
    return collection.collect_products(
        read_table(spark, data_dir, "product_list"),
        read_text_table(spark, data_dir, "scraped_items"),
        FolderTopic(f"{output}/topic"),
        output,
    )


def convert_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the scraped items to reviews and flatten them into the review CSV."""
    scraped_items = read_text_table(spark, data_dir, "scraped_items")
    return collection.convert_items(
        scraped_items, new_scratch_path(spark, "review-csv")
    ).reviews


def recent_reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent reviews for each listed product."""
    products = items.listed_products(read_table(spark, data_dir, "product_list"))
    recent_reviews = items.most_recent(
        read_text_table(spark, data_dir, "scraped_items"), products
    )
    asin = col("requested_asin").alias("asin")
    return recent_reviews.select("item_id", asin, "recency_rank", "posted_on", "text")


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding, size, text column and label source of each input file."""
    delivery = deliveries.from_table(read_text_table(spark, data_dir, "review_files"))
    return delivery.report.drop("file_name")


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with varying encodings and headers into a single table."""
    delivery = deliveries.from_table(read_text_table(spark, data_dir, "review_files"))
    return collection.ingest(delivery, new_scratch_path(spark, "ingested")).drop(
        "record_no"
    )


def ingest_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed reviews from the raw dumps; a file with none gets one row with ``review_no`` 0."""
    files = read_text_table(spark, data_dir, "review_dumps").withColumnRenamed(
        "dump_id", "file_id"
    )
    reviews, report = collection.ingest_dumps(files, new_scratch_path(spark, "dumps"))
    placeholders = report.filter(col("reviews") == 0).select(
        "file_id", lit(0).alias("review_no"), "form", "damaged"
    )
    return reviews.unionByName(
        placeholders, allowMissingColumns=True
    ).withColumnRenamed("file_id", "dump_id")


def combine_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled and unlabelled datasets, treating unlabelled reviews as original."""
    return datasets.combine_files(
        read_table(spark, data_dir, "labeled_reviews"),
        read_table(spark, data_dir, "unlabeled_reviews"),
        new_scratch_path(spark, "combined"),
    )


def publish_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``product_reviews`` as text messages and read them back from the topic."""
    published_df = _publish_and_read_back(
        messages.flat_messages(read_table(spark, data_dir, "product_reviews"))
    )
    return published_df.select(
        from_json("payload", "text string")["text"].alias("text"), "payload"
    )


def publish_review_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``product_reviews`` as product message envelopes and read them back from the topic."""
    published_df = _publish_and_read_back(
        messages.envelopes(read_table(spark, data_dir, "product_reviews"))
    )
    fields = [
        variant_get(
            "message", f"$.review_data.{items.REVIEW_HEADINGS[name]}", "string"
        ).alias(name)
        for name in messages.ENVELOPE_COLUMNS
    ]
    return published_df.withColumn("message", parse_json("payload")).select(
        variant_get("message", "$.product_asin", "string").alias("product_asin"),
        *fields,
        variant_get("message", "$.review_data.verified", "boolean").alias("verified"),
        "payload",
    )


def _publish_and_read_back(messages_df: DataFrame) -> DataFrame:
    topic = FolderTopic(new_scratch_path(messages_df.sparkSession, "topic"))
    log.info("Published %d messages", publish(messages_df, topic))
    return topic.read(messages_df.sparkSession)
