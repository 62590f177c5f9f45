"""Feature engineering queries: n-grams, vocabularies, scaling and feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, get, inline, inline_outer

from reviewsift.frames import create_small_df
from reviewsift.functions import arrays
from reviewsift.models.features import ClusterSpace, FeatureSpace, ScalingStats
from reviewsift.operators import style, style_batches, terms
from reviewsift.plans import datasets
from reviewsift.session import new_scratch_path
from reviewsift.sources.tables import read_stop_words, read_text_table

VOCABULARY_SCHEMA = (
    "term string, term_index int, total_count bigint, document_count bigint, idf double"
)


def training_rows(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str]
) -> DataFrame:
    """Preprocess and materialize the labelled training reviews."""
    reviews = style.filter_labelled(
        read_text_table(spark, data_dir, "training_reviews")
    )
    return datasets.materialize_prepared_reviews(reviews, stop_words)


def held_out_vectors(
    spark: SparkSession, data_dir: str, space: FeatureSpace
) -> DataFrame:
    """Vectorise the valid reviews in the holdout table, ``labeled_reviews``."""
    reviews = read_text_table(spark, data_dir, "labeled_reviews")
    return space.vectorise(
        style.prepare(reviews, space.stop_words, style_batches.clean_and_measure)
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram per preprocessed review."""
    reviews = read_text_table(spark, data_dir, "training_reviews")
    prepared_df = style.prepare(reviews, read_stop_words(spark, data_dir))
    return terms.counts_per_review(terms.with_ngrams(prepared_df))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the text model's 1,000-term vocabulary."""
    stop_words = read_stop_words(spark, data_dir)
    vocab = FeatureSpace.fit_terms(
        training_rows(spark, data_dir, stop_words), stop_words
    ).vocabulary
    vocab.save(spark, new_scratch_path(spark, "features"))
    columns = (
        vocab.terms,
        range(len(vocab.terms)),
        vocab.total_counts,
        vocab.document_counts,
        vocab.idf,
    )
    return create_small_df(spark, zip(*columns, strict=True), VOCABULARY_SCHEMA)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on the labelled reviews and return L2-normalised weights for all preprocessed reviews."""
    stop_words = read_stop_words(spark, data_dir)
    reviews = datasets.materialize_prepared_reviews(
        read_text_table(spark, data_dir, "training_reviews"), stop_words
    )
    return _explode_tfidf_weights(
        FeatureSpace.fit_terms(style.filter_labelled(reviews), stop_words), reviews
    )


def clustering_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the 500 most frequent content words in the unlabelled reviews."""
    stop_words = read_stop_words(spark, data_dir)
    reviews = datasets.materialize_prepared_reviews(
        read_text_table(spark, data_dir, "unlabeled_reviews"), stop_words
    )
    return _explode_tfidf_weights(
        ClusterSpace.fit_terms(reviews, stop_words), reviews
    ).drop("term_index")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling on the labelled reviews and return style feature z-scores for all preprocessed reviews."""
    stop_words = read_stop_words(spark, data_dir)
    reviews = datasets.materialize_prepared_reviews(
        read_text_table(spark, data_dir, "training_reviews"), stop_words
    )
    scaling = ScalingStats.fit(style.filter_labelled(reviews), style.STYLE_FEATURES)
    scaled_df = reviews.withColumns(scaling.standardised())
    scaling.save(spark, new_scratch_path(spark, "features"))
    return scaled_df.select("review_id", *style.STYLE_FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature space on the training reviews and return the holdout vectors, one row per entry."""
    stop_words = read_stop_words(spark, data_dir)
    space = FeatureSpace.fit(training_rows(spark, data_dir, stop_words), stop_words)
    entries = inline(arrays_zip("feature_indices", "feature_values"))
    reviews = style.prepare(
        read_text_table(spark, data_dir, "labeled_reviews"), stop_words
    )
    exploded_df = space.transform(reviews).select(
        "review_id", entries.alias("feature_index", "feature_value")
    )
    feature_name = _name_at(space.names, "feature_index").alias("feature_name")
    return exploded_df.select(
        "review_id", "feature_index", feature_name, "feature_value"
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build balanced, vectorised training and validation sets from the partially labelled table."""
    reviews = read_text_table(spark, data_dir, "training_reviews")
    output = new_scratch_path(spark, "training-set")
    return datasets.build_training_set(
        reviews, read_stop_words(spark, data_dir), output
    )


def build_training_set_two_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vectorised datasets by augmenting the labelled reviews and pseudo-labelling the unlabelled ones."""
    return datasets.build_augmented_training_set(
        read_text_table(spark, data_dir, "labeled_reviews"),
        read_text_table(spark, data_dir, "unlabeled_reviews"),
        read_stop_words(spark, data_dir),
        new_scratch_path(spark, "training-set"),
    )


def _explode_tfidf_weights(space: FeatureSpace, reviews: DataFrame) -> DataFrame:
    """Return one row per review and in-vocabulary term; a review with none gets one row with weight 0."""
    entries = inline_outer(arrays_zip("term_indices", "term_weights"))
    exploded_df = space.weigh_terms(reviews).select(
        "review_id", entries.alias("term_index", "weight")
    )
    term = _name_at(space.vocabulary.terms, "term_index").alias("term")
    weights_df = exploded_df.select("review_id", "term_index", term, "weight")
    return weights_df.fillna({"term_index": -1, "term": "", "weight": 0.0})


def _name_at(names: list[str], index_column: str) -> Column:
    return get(arrays.collection_literal(names, "array<string>"), index_column)
