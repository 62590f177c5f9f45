"""Base classes and shared helpers for classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Semaphore
from typing import Any, ClassVar, Self

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewsift.frames import concurrently, scratch_folder
from reviewsift.functions.labels import label_from_condition
from reviewsift.models.examples import Examples, cache_allowance, get_fit_parallelism
from reviewsift.sources import storage

MLLIB_COLUMNS = {
    "labelCol": "y",
    "weightCol": "weight",
    "predictionCol": "_prediction",
}


class Classifier(ABC):
    """A fitted model that predicts the probability that a vectorised review is generated."""

    name: ClassVar[str]
    # Additional output columns of :meth:`score`.
    extra_columns: ClassVar[tuple[str, ...]] = ()
    # Whether fitting caches a bin index for every feature of every row, regardless of sparsity.
    bins_rows: ClassVar[bool] = False

    @classmethod
    @abstractmethod
    def fit(cls, examples: Examples) -> Self:
        """Fit the model with its default hyperparameters."""

    @abstractmethod
    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the predicted probability as ``p_<name>``."""

    @classmethod
    def says_generated(cls) -> Column:
        """Return a boolean column that is true for scored rows classified as generated."""
        return col(f"p_{cls.name}") > 0.5

    @classmethod
    def verdict(cls) -> tuple[Column, Column]:
        """Return the ``probability`` and ``prediction`` columns for scored rows."""
        prediction = label_from_condition(cls.says_generated()).alias("prediction")
        return col(f"p_{cls.name}").alias("probability"), prediction

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``<folder>/<name>``, overwriting any existing one."""
        self._write(spark, f"{folder}/{self.name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that :meth:`save` wrote to ``folder``."""
        return cls._read(
            spark,
            storage.require_artifact(
                spark, f"{folder}/{cls.name}", f"{cls.name} model"
            ),
        )

    def _write(self, spark: SparkSession, location: str) -> None:
        storage.write_arrays(spark, f"{location}/parameters.npz", **vars(self))

    @classmethod
    def _read(cls, spark: SparkSession, location: str) -> Self:
        path = storage.require_artifact(
            spark, f"{location}/parameters.npz", f"{cls.name} model"
        )
        params = storage.read_arrays(spark, path)
        return cls(
            **{
                name: array if array.ndim else array.item()
                for name, array in params.items()
            }
        )


@dataclass(frozen=True)
class MLlibClassifier(Classifier):
    """A classifier that wraps a single MLlib model."""

    model: Any
    model_type: ClassVar[type]

    @classmethod
    def without_summary(cls, spark: SparkSession, model: Any) -> Self:
        """Wrap a fitted model, saving and reloading it to drop its training summary.

        The summary references the SparkSession and would be serialised with the model. Serialisation fails
        once the session has observed any metric.
        """
        with scratch_folder(spark) as folder:
            cls(model).save(spark, folder)
            return cls.load(spark, folder)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the predicted probability as ``p_<name>``."""
        output_params = {
            self.model.probabilityCol: "_probability",
            self.model.rawPredictionCol: "_scores",
        }
        scored_df = self.model.transform(features_df, output_params).withColumns(
            self._outputs()
        )
        return scored_df.drop("_probability", "_scores", "_prediction")

    def _outputs(self) -> dict[str, Column]:
        return {f"p_{self.name}": vector_to_array(col("_probability"))[1]}

    def _write(self, spark: SparkSession, location: str) -> None:
        self.model.write().overwrite().save(location)

    @classmethod
    def _read(cls, spark: SparkSession, location: str) -> Self:
        return cls(cls.model_type.load(location))


def fit_concurrently(
    params: Mapping[type[Classifier], Mapping[str, Any]], examples: Examples
) -> list[Classifier]:
    """Fit several classifiers concurrently on the same examples, each with its own hyperparameters.

    Tree learners are throttled if their binned rows would otherwise evict each other from the cache on every pass.
    """
    spark = examples.rows.sparkSession
    semaphore = Semaphore(
        get_fit_parallelism(
            examples.count, cache_allowance(spark), examples.binned_row_bytes
        )
    )

    def fit_model(model_type: type[Classifier]) -> Classifier:
        with semaphore if model_type.bins_rows else nullcontext():
            return model_type.fit(examples, **params[model_type])

    return concurrently(
        spark, (partial(fit_model, model_type) for model_type in params)
    )
