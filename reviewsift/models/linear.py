"""Logistic regression and Gaussian naive Bayes."""

from __future__ import annotations

from typing import Any, Self

from pyspark.ml import classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from reviewsift.models.base import MLLIB_COLUMNS, MLlibClassifier
from reviewsift.models.examples import Examples


class Logistic(MLlibClassifier):
    """Class-balanced ridge logistic regression."""

    name = "logistic"
    model_type = classification.LogisticRegressionModel

    @classmethod
    def fit(cls, examples: Examples, **params: Any) -> Self:
        """Minimise the total weighted log loss plus an L2 penalty of half the sum of squared coefficients."""
        # Scale regParam by the row count, because MLlib divides the loss by the total weight, which equals it.
        default_params = {
            "regParam": 1 / examples.count,
            "standardization": False,
            "maxIter": 1000,
            "tol": 1e-8,
        }
        estimator = classification.LogisticRegression(
            **MLLIB_COLUMNS, **(default_params | params)
        )
        return cls.without_summary(
            examples.rows.sparkSession,
            estimator.fit(examples.for_light_passes().balanced()),
        )


class NaiveBayes(MLlibClassifier):
    """Gaussian naive Bayes. It also adds ``log_odds``, since its probabilities saturate."""

    name = "naive_bayes"
    extra_columns = ("log_odds",)
    model_type = classification.NaiveBayesModel

    @classmethod
    def fit(cls, examples: Examples) -> Self:
        """Estimate each class's prior, means and variances in one aggregation."""
        estimator = classification.NaiveBayes(**MLLIB_COLUMNS, modelType="gaussian")
        return cls(estimator.fit(examples.fitted.withColumn("weight", lit(1.0))))

    @classmethod
    def says_generated(cls) -> Column:
        """Return a boolean column that is true where the log odds are positive."""
        return col("log_odds") > 0

    def _outputs(self) -> dict[str, Column]:
        class_scores = vector_to_array(col("_scores"))
        return super()._outputs() | {"log_odds": class_scores[1] - class_scores[0]}
