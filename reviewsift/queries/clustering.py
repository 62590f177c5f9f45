"""Clustering and pseudo-labelling queries for the unlabelled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsift.models.clustering import cluster_profile
from reviewsift.operators.style import CLUSTER_FEATURES
from reviewsift.plans import clustering
from reviewsift.session import new_scratch_path
from reviewsift.sources.tables import read_stop_words, read_text_table


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cluster, distances to the three centroids and confidence score."""
    return _assignments(spark, data_dir).drop(*CLUSTER_FEATURES)


def cluster_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and style profile, and whether it represents generated or original reviews."""
    return cluster_profile(_assignments(spark, data_dir))


def pseudo_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review by its cluster, falling back to a three-model vote for the ambiguous cluster."""
    reviews = read_text_table(spark, data_dir, "unlabeled_reviews")
    output = new_scratch_path(spark, "pseudo-labels")
    return clustering.pseudo_label(
        reviews, read_stop_words(spark, data_dir), output
    ).drop("clean_text")


def _assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_text_table(spark, data_dir, "unlabeled_reviews")
    return clustering.cluster(
        reviews, read_stop_words(spark, data_dir), new_scratch_path(spark, "clusters")
    )
