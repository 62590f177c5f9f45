"""Pseudo-labelling runs the voters only on reviews in the middle cluster."""

from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import col, raise_error, when

from reviewsift.models.clustering import VOTER_COLUMNS, VOTERS, Clusters, PseudoLabeller
from tests.test_classifiers import as_vectors


class MiddleClusterOnlyVoter(NamedTuple):
    name: str

    def score(self, vectors_df):
        error_expr = raise_error("A voter was asked about an outer cluster")
        return vectors_df.withColumn(
            f"p_{self.name}", when(col("review_id") == 1, 0.75).otherwise(error_expr)
        )


def test_outer_clusters_are_labelled_without_running_voters(spark, monkeypatch):
    monkeypatch.setattr(Clusters, "assign", Clusters.locate)
    labeller = PseudoLabeller(
        Clusters(None, np.eye(3)),
        [MiddleClusterOnlyVoter(voter.name) for voter in VOTERS],
    )
    labelled_df = labeller.label(as_vectors(spark, np.eye(3))).select(
        "review_id", "label", *VOTER_COLUMNS
    )
    expected = [
        (0, "CG", None, None, None),
        (1, "CG", 0.75, 0.75, 0.75),
        (2, "OR", None, None, None),
    ]
    assert sorted(labelled_df.collect()) == expected
