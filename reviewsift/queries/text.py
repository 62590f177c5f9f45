"""Text cleaning and feature extraction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewsift.functions import text
from reviewsift.operators import sentiment, signals, style
from reviewsift.sources.tables import read_stop_words, read_table, read_text_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each training text and remove URLs, mentions and symbols."""
    reviews = read_text_table(spark, data_dir, "training_reviews")
    return reviews.select(
        "review_id", text.clean(col("review_text")).alias("clean_text")
    )


def linguistic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven style features used for model training."""
    features = style.clean_and_measure(
        _read_non_null_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return features.select("review_id", *style.STYLE_FEATURES)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving variant of the style features, used to inspect individual reviews."""
    reviews = _read_non_null_texts(spark, data_dir, "labeled_reviews")
    features = style.add_serving_features(reviews, read_stop_words(spark, data_dir))
    return features.select("review_id", *style.STYLE_FEATURES)


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quality rule, if any, excludes each review from training, and whether it can be scored."""
    reviews = read_text_table(spark, data_dir, "training_reviews")
    return style.clean_and_measure(reviews, read_stop_words(spark, data_dir)).select(
        "review_id",
        style.quality_filter_status().alias("verdict"),
        text.has_content(col("review_text"), text.SPACE).alias("scorable"),
    )


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for all training: filtered reviews with cleaned text and style features."""
    reviews = read_text_table(spark, data_dir, "training_reviews")
    passthrough_columns = ("review_id", "asin", "label", "ratings", "review_sentiment")
    prepared = style.prepare(reviews, read_stop_words(spark, data_dir))
    return prepared.select(*passthrough_columns, "clean_text", *style.STYLE_FEATURES)


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven style features used to cluster unlabelled reviews."""
    reviews = read_text_table(spark, data_dir, "unlabeled_reviews")
    prepared = style.prepare(reviews, read_stop_words(spark, data_dir))
    features = prepared.select("review_id", *style.CLUSTER_FEATURES)
    return features.withColumnRenamed("nonblank_sentences", "sentence_count")


def raw_style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capitalisation, punctuation, lexical diversity and repetition features from the raw text."""
    reviews = signals.analysable(_read_non_null_texts(spark, data_dir))
    return signals.raw_style(reviews, read_stop_words(spark, data_dir)).drop(
        "review_text"
    )


def sentence_length_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variation in sentence length within each review."""
    return signals.sentence_rhythm(
        signals.analysable(_read_non_null_texts(spark, data_dir))
    ).drop("review_text")


def wording_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each review's use of superlatives, formulaic phrases and product detail terms."""
    return signals.wording_signals(
        signals.analysable(_read_non_null_texts(spark, data_dir))
    ).drop("review_text")


def unusual_pattern_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review on repeated punctuation, all-caps text, repeated words and multiple formulaic phrases."""
    scored = signals.unusual_patterns(
        signals.analysable(_read_non_null_texts(spark, data_dir))
    )
    return scored.select(
        "review_id", "punctuation_run", "capitals_run", "doubled_word", "pattern_score"
    )


def sentiment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's mean sentiment and its consistency across sentences."""
    reviews = signals.analysable(_read_non_null_texts(spark, data_dir))
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return sentiment.sentiment_consistency(reviews, lexicon).drop("review_text")


def phrase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeated formulaic phrases, generic expressions, mixed sentiment and natural writing patterns."""
    return signals.phrase_flags(_read_non_null_texts(spark, data_dir)).drop(
        "review_text"
    )


def _read_non_null_texts(
    spark: SparkSession, data_dir: str, table: str = "training_reviews"
) -> DataFrame:
    reviews = read_text_table(spark, data_dir, table).select("review_id", "review_text")
    return reviews.filter(col("review_text").isNotNull())
