"""Convert reviews with style features into sparse vectors: TF-IDF weights followed by scaled style features.

Fitting runs two aggregations with fixed-size results. The transform is row-wise, so training, batch scoring
and streaming all vectorise identically and without a shuffle. It has two equivalent implementations:
column expressions, and an Arrow UDF for model input, which requires a Python worker anyway.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    lit,
    log,
    map_from_entries,
    row_number,
    sequence,
    struct,
    unwrap_udt,
    var_pop,
    zeroifnull,
    zip_with,
)

from reviewsift.frames import named_struct, create_small_df
from reviewsift.functions import arrays
from reviewsift.models.vectors import (
    ENTRY_COLUMNS,
    compute_ml_vector,
    from_ml_vector,
    to_ml_vector,
    append_dense_features,
)
from reviewsift.operators import term_batches, terms
from reviewsift.operators.style import CLUSTER_FEATURES, STYLE_FEATURES
from reviewsift.operators.term_batches import Tokenizer, TermOccurrences
from reviewsift.sources import storage

# NumPy's logarithm can differ from Spark's in the last bit, so counts up to this use a Spark-computed lookup table.
LOG_TABLE_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms in code point order, with their statistics in parallel lists."""

    terms: list[str]
    total_counts: list[int]
    document_counts: list[int]
    idf: list[float]

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        num_docs: int,
        size: int,
        min_docs: int,
        max_doc_fraction: float,
    ) -> Vocabulary:
        """Select the ``size`` most frequent terms within the document frequency limits."""
        eligible_df = _filter_by_document_frequency(
            counts_df, lit(num_docs), min_docs, max_doc_fraction
        )
        return cls._of(
            eligible_df.orderBy(desc("total_count"), "term").limit(size).collect()
        )

    @classmethod
    def fit_without_each_fold(
        cls,
        counts_df: DataFrame,
        num_docs: Sequence[int],
        size: int,
        min_docs: int,
        max_doc_fraction: float,
    ) -> list[Vocabulary]:
        """Fit a vocabulary per ``fold`` on the ``num_docs[fold]`` reviews outside it, from one set of term counts."""
        count_columns = ("total_count", "document_count")
        fold = col("fold")
        by_fold = map_from_entries(
            collect_list(struct(fold, struct(*count_columns)))
        ).alias("by_fold")
        totals_df = counts_df.groupBy("term").agg(
            by_fold, *(F.sum(name).alias(name) for name in count_columns)
        )
        train_counts_df = totals_df.withColumn(
            "fold", explode(lit(list(range(len(num_docs)))))
        ).withColumns(
            {
                name: col(name) - zeroifnull(col("by_fold")[fold][name])
                for name in count_columns
            }
        )
        rank = row_number().over(
            Window.partitionBy(fold).orderBy(desc("total_count"), "term")
        )
        eligible_df = _filter_by_document_frequency(
            train_counts_df.drop("by_fold"),
            lit(list(num_docs))[fold],
            min_docs,
            max_doc_fraction,
        )
        rows = (
            eligible_df.withColumn("rank", rank).filter(col("rank") <= size).collect()
        )
        return [
            cls._of(row for row in rows if row.fold == fold_index)
            for fold_index in range(len(num_docs))
        ]

    @classmethod
    def _of(cls, rows: Iterable[Row]) -> Vocabulary:
        rows = sorted(rows, key=lambda row: row.term)
        return cls(
            *(
                [row[name] for row in rows]
                for name in ("term", "total_count", "document_count", "idf")
            )
        )

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # MLlib rejects an empty vocabulary. "" is a safe placeholder because no term is empty.
        return CountVectorizerModel.from_vocabulary(
            self.terms or [""], "terms", "_counts"
        )

    def weigh(self, reviews: DataFrame, sublinear: bool) -> DataFrame:
        """Replace ``terms`` with ascending ``term_indices`` and L2-normalised TF-IDF ``term_weights``."""
        counts = unwrap_udt("_counts")
        idf = arrays.collection_literal(self.idf, "array<double>")

        def compute_tfidf(index: Column, count: Column) -> Column:
            return (1 + log(count) if sublinear else count) * get(idf, index)

        tfidf = zip_with(counts["indices"], counts["values"], compute_tfidf)
        return (
            self._counter.transform(reviews)
            .withColumns({"term_indices": counts["indices"], "_raw": tfidf})
            .withColumn("term_weights", arrays.l2_normalise(col("_raw")))
            .drop("terms", "_counts", "_raw")
        )

    def batch_weigher(
        self, spark: SparkSession, sublinear: bool
    ) -> Callable[[TermOccurrences], tuple[np.ndarray, ...]]:
        """Build a batch version of :meth:`weigh` that returns row indices, term indices and weights (COO format)."""
        vocabulary_terms = self.terms
        idf = np.array(self.idf)
        log_table = _build_log_table(spark)

        def compute_tfidf(batch: TermOccurrences) -> tuple[np.ndarray, ...]:
            indices = (
                pc.index_in(batch.terms, pa.array(vocabulary_terms, batch.terms.type))
                .fill_null(-1)
                .to_numpy()[batch.codes]
            )
            in_vocabulary = indices >= 0
            rows, indices, counts = term_batches.count_pairs(
                batch.rows[in_vocabulary], indices[in_vocabulary], len(vocabulary_terms)
            )
            if sublinear:
                extra_logs = np.log(
                    np.arange(len(log_table), counts.max(initial=0)) + 1
                )
                counts = 1 + np.concatenate([log_table, extra_logs])[counts - 1]
            tfidf = counts * idf[indices]
            return (
                rows,
                indices,
                tfidf / np.sqrt(np.bincount(rows, tfidf * tfidf))[rows],
            )

        return compute_tfidf

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``vocabulary.json``."""
        storage.write_json(spark, f"{folder}/vocabulary.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        """Read ``vocabulary.json``."""
        location = storage.require_artifact(
            spark, f"{folder}/vocabulary.json", "vocabulary"
        )
        return cls(**storage.read_json(spark, location))


@dataclass(frozen=True)
class ScalingStats:
    """Per-column means and population standard deviations, with the row count they were computed from."""

    means: dict[str, float]
    deviations: dict[str, float]
    rows: int

    @classmethod
    def fit(cls, reviews: DataFrame, columns: Sequence[str]) -> ScalingStats:
        """Compute column statistics in one pass. Constant columns are centred exactly and scaled by 1."""
        return cls._pooled(reviews.agg(*_moments(columns)).collect(), columns)

    @classmethod
    def fit_without_each_fold(
        cls, reviews: DataFrame, columns: Sequence[str], num_folds: int
    ) -> list[ScalingStats]:
        """Compute statistics for each ``fold`` from the reviews in the other folds, in one pass."""
        fold_stats = reviews.groupBy("fold").agg(*_moments(columns)).collect()
        return [
            cls._pooled([row for row in fold_stats if row.fold != fold], columns)
            for fold in range(num_folds)
        ]

    @classmethod
    def _pooled(
        cls, group_stats: Sequence[Row], columns: Sequence[str]
    ) -> ScalingStats:
        num_rows = sum(group.rows for group in group_stats)
        if num_rows == 0:
            raise ValueError("There are no usable training reviews")
        means, stddevs = {}, {}
        for name in columns:
            weighted_stats = [
                (group.rows / num_rows, group[name]) for group in group_stats
            ]
            low = min(stats.low for _, stats in weighted_stats)
            high = max(stats.high for _, stats in weighted_stats)
            mean = math.fsum(weight * stats.mean for weight, stats in weighted_stats)
            variance = math.fsum(
                weight * (stats.variance + (stats.mean - mean) ** 2)
                for weight, stats in weighted_stats
            )
            means[name], stddevs[name] = (
                (float(low), 1.0) if low == high else (mean, math.sqrt(variance))
            )
        return cls(means, stddevs, num_rows)

    def standardised(self) -> dict[str, Column]:
        """Return a z-score expression for each column."""
        return {
            name: (col(name) - mean) / self.deviations[name]
            for name, mean in self.means.items()
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``scaling.json``."""
        storage.write_json(spark, f"{folder}/scaling.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ScalingStats:
        """Read ``scaling.json``."""
        location = storage.require_artifact(spark, f"{folder}/scaling.json", "scaling")
        return cls(**storage.read_json(spark, location))


@dataclass(frozen=True)
class FeatureSpace:
    """The feature space for classifiers: up to 1,000 unigrams and bigrams, followed by eleven style features."""

    vocabulary: Vocabulary
    scaling: ScalingStats
    stop_words: list[str]

    style_columns: ClassVar[Sequence[str]] = STYLE_FEATURES
    max_terms: ClassVar[int] = 1000
    min_documents: ClassVar[int] = 5
    max_document_share: ClassVar[float] = 0.8
    sublinear: ClassVar[bool] = True

    @staticmethod
    def with_terms(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
        """Tokenize reviews into the ``terms`` column used by this feature space."""
        return terms.with_ngrams(reviews)

    @staticmethod
    def cutter(stop_words: Sequence[str]) -> Tokenizer:
        """Return a batch tokenizer that produces the same terms as :meth:`with_terms`."""
        return term_batches.ngram_tokenizer()

    @classmethod
    def fit(cls, reviews: DataFrame, stop_words: Sequence[str]) -> Self:
        """Fit on reviews with style features. Scans the input twice."""
        return cls._with_vocabulary(
            reviews, ScalingStats.fit(reviews, cls.style_columns), stop_words
        )

    @classmethod
    def fit_terms(cls, reviews: DataFrame, stop_words: Sequence[str]) -> Self:
        """Fit only the vocabulary, for use with :meth:`weigh_terms`. Empty input gives an empty vocabulary."""
        return cls._with_vocabulary(
            reviews, ScalingStats({}, {}, reviews.count()), stop_words
        )

    @classmethod
    def fit_without_each_fold(
        cls, reviews: DataFrame, num_folds: int, stop_words: Sequence[str]
    ) -> list[Self]:
        """Fit a feature space for each ``fold`` on the other folds. The reviews must have style features."""
        scalings = ScalingStats.fit_without_each_fold(
            reviews, cls.style_columns, num_folds
        )
        limits = cls.max_terms, cls.min_documents, cls.max_document_share
        counts_df = term_batches.corpus_counts(
            reviews, cls.cutter(stop_words), col("fold")
        )
        vocabularies = Vocabulary.fit_without_each_fold(
            counts_df, [scaling.rows for scaling in scalings], *limits
        )
        return [
            cls(*components, list(stop_words))
            for components in zip(vocabularies, scalings, strict=True)
        ]

    @classmethod
    def _with_vocabulary(
        cls, reviews: DataFrame, scaling: ScalingStats, stop_words: Sequence[str]
    ) -> Self:
        limits = cls.max_terms, cls.min_documents, cls.max_document_share
        counts_df = term_batches.corpus_counts(reviews, cls.cutter(stop_words))
        vocabulary = Vocabulary.fit(counts_df, scaling.rows, *limits)
        return cls(vocabulary, scaling, list(stop_words))

    @property
    def names(self) -> list[str]:
        """The feature names in vector index order."""
        return [*self.vocabulary.terms, *self.style_columns]

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.names)

    def weigh_terms(self, reviews: DataFrame) -> DataFrame:
        """Add ``term_indices`` and TF-IDF ``term_weights`` computed from ``clean_text``."""
        return self.vocabulary.weigh(
            self.with_terms(reviews, self.stop_words), self.sublinear
        )

    def transform(self, reviews: DataFrame) -> DataFrame:
        """Add ``feature_indices``, ``feature_values`` and the equivalent MLlib ``features`` vector.

        Absent terms are omitted. Style features are always stored and always come last.
        """
        style_indices = sequence(lit(len(self.vocabulary.terms)), lit(self.width - 1))
        style_values = array(*self.scaling.standardised().values())
        feature_columns = {
            "feature_indices": concat("term_indices", style_indices),
            "feature_values": concat("term_weights", style_values),
        }
        features_df = self.weigh_terms(reviews).withColumns(feature_columns)
        return features_df.drop("term_indices", "term_weights", "features").select(
            "*", to_ml_vector(self.width)
        )

    def vectorise(self, reviews: DataFrame) -> DataFrame:
        """Like :meth:`transform`, but batched. Much faster, though the index and value columns also need Python."""
        text_column, vectorise_batch = self.batch_vectoriser(reviews.sparkSession)
        vector = compute_ml_vector(
            vectorise_batch, [text_column, *self.scaling.means], self.width
        )
        return (
            reviews.drop("features", *ENTRY_COLUMNS)
            .select("*", vector)
            .select("*", *from_ml_vector())
        )

    def batch_vectoriser(
        self, spark: SparkSession
    ) -> tuple[Column, Callable[..., Iterable[pa.Array]]]:
        """Return the input text column and a function mapping texts and raw style features to indices and values."""
        (text_column, tokenize), style_offset = self.cutter(self.stop_words), len(
            self.vocabulary.terms
        )
        compute_tfidf = self.vocabulary.batch_weigher(spark, self.sublinear)
        means = list(self.scaling.means.values())
        stddevs = [self.scaling.deviations[name] for name in self.scaling.means]

        def vectorise_batch(
            texts: pa.Array, *style_features: pa.Array
        ) -> Iterable[pa.Array]:
            scaled_style = (
                np.column_stack([np.asarray(values) for values in style_features])
                - means
            ) / stddevs
            chunks = [
                append_dense_features(
                    *compute_tfidf(tokenize(texts[row_slice])),
                    scaled_style[row_slice],
                    style_offset,
                )
                for row_slice in term_batches.slice_by_bytes(texts)
            ]
            return map(pa.concat_arrays, zip(*chunks, strict=True))

        return text_column, vectorise_batch

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the vocabulary, scaling statistics, stop words and feature names."""
        self.vocabulary.save(spark, folder)
        self.scaling.save(spark, folder)
        storage.write_json(spark, f"{folder}/stop_words.json", self.stop_words)
        storage.write_json(spark, f"{folder}/feature_names.json", self.names)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved feature space. If an artifact is missing, the error names it."""
        vocabulary = Vocabulary.load(spark, folder)
        scaling = ScalingStats.load(spark, folder)
        stop_words_path = storage.require_artifact(
            spark, f"{folder}/stop_words.json", "stop list"
        )
        return cls(vocabulary, scaling, storage.read_json(spark, stop_words_path))


class ClusterSpace(FeatureSpace):
    """The feature space for clustering: up to 500 content words, followed by seven style features."""

    style_columns = CLUSTER_FEATURES
    max_terms = 500
    min_documents = 1
    max_document_share = 1.0
    sublinear = False
    with_terms = staticmethod(terms.with_content_words)
    cutter = staticmethod(term_batches.content_words)


def _filter_by_document_frequency(
    counts_df: DataFrame, num_docs: Column, min_docs: int, max_doc_fraction: float
) -> DataFrame:
    """Keep terms within the document frequency limits and add their smoothed ``idf``."""
    doc_frequency = col("document_count")
    eligible_df = counts_df.filter(
        (doc_frequency >= min_docs) & (doc_frequency / num_docs <= max_doc_fraction)
    )
    return eligible_df.withColumn("idf", log((1 + num_docs) / (1 + doc_frequency)) + 1)


@lru_cache(maxsize=1)
def _build_log_table(spark: SparkSession) -> np.ndarray:
    """Compute the natural logarithm of each count from 1 to ``LOG_TABLE_SIZE`` in Spark."""
    counts = sequence(lit(1), "last")
    logs_df = create_small_df(spark, [[LOG_TABLE_SIZE]], "last int").select(
        F.transform(counts, lambda count: log(count))
    )
    return np.array(logs_df.collect()[0][0])


def _moments(columns: Sequence[str]) -> list[Column]:
    def summarise_column(name: str) -> Column:
        return named_struct(
            low=F.min(name), high=F.max(name), mean=avg(name), variance=var_pop(name)
        )

    return [
        F.count("*").alias("rows"),
        *(summarise_column(name).alias(name) for name in columns),
    ]
