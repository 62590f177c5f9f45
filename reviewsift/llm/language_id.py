"""Nearest-centroid language identification on TF-IDF n-gram vectors, with several centroids per language."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from reviewsift.llm.batches import Batches, to_valid_utf8
from reviewsift.llm.groups import sample_per_class, seeded_uniform
from reviewsift.sources import storage

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
# Odd 64-bit multiplier derived from the golden ratio (Fibonacci hashing) to spread n-grams across buckets.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
KMEANS_ITERATIONS = 12
# Text lengths, in distinct n-grams, at which each language's median similarity is recorded.
LENGTH_STEPS = np.array([0, *(4 ** np.arange(1, BUCKET_BITS // 2 + 1))])
PREDICTION_SCHEMA = (
    "language string, nearest string, similarity double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a matrix with one unit centroid per column, and the language of each centroid.

    For each centroid, ``usual`` holds the median similarity of its language's texts at each of ``LENGTH_STEPS``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        centroids_per_language: int = 4,
        texts_per_language: int = 2_000,
        max_languages: int = 256,
        seed: int = 42,
    ) -> LanguageModel:
        """Fit on ``doc_id``, ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Document frequencies are computed over all remaining rows. Each language's centroids come from
        spherical k-means on a seeded, deduplicated sample of at most ``texts_per_language`` full texts.
        To bound the model size, fitting fails if there are more than ``max_languages`` languages.
        """
        rows = docs.select("doc_id", to_valid_utf8().alias("text"), "lang")
        rows = rows.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        idf = _compute_idf(rows)

        def cluster_language(texts: pa.Table) -> pa.Table:
            letter_table = _build_letter_table()
            vectors = [
                _tfidf_vector(text, letter_table, idf)
                for text in sorted(set(texts["text"].to_pylist()))
            ]
            centroids, similarities = _spherical_kmeans(
                vectors, centroids_per_language, seed
            )
            medians = _median_similarity_by_length(
                np.array([len(buckets) for buckets, _ in vectors]), similarities
            )
            return pa.table(
                {
                    "lang": texts["lang"][:1],
                    "centroids": [centroids.ravel()],
                    "usual": [medians],
                }
            )

        sample = sample_per_class(
            rows,
            "lang",
            seeded_uniform(seed, "doc_id", "text"),
            texts_per_language,
            max_languages,
        )
        schema = "lang string, centroids array<float>, usual array<double>"
        fitted = (
            sample.groupBy("lang")
            .applyInArrow(cluster_language, schema)
            .toArrow()
            .sort_by("lang")
        )
        centroid_blocks = [
            row.values.to_numpy().reshape(-1, NUM_BUCKETS)
            for row in fitted["centroids"]
        ]
        language_idx = np.repeat(
            np.arange(len(centroid_blocks)), [len(block) for block in centroid_blocks]
        )
        return cls(
            idf,
            np.vstack(
                [np.empty((0, NUM_BUCKETS), np.float32), *centroid_blocks]
            ).T.copy(),
            np.array(fitted["lang"].to_pylist(), str)[language_idx],
            np.array(fitted["usual"].to_pylist())[language_idx],
        )

    def predict(self, text_column: str = "text", *, tolerance: float = 0.5) -> Column:
        """Return a struct of ``language``, ``nearest``, ``similarity`` and ``rejected`` for each full text.

        ``nearest`` is the language of the closest centroid, with ties broken by name, and ``similarity``
        is its cosine similarity, from 0 to 1. If that is below ``tolerance`` times the language's median
        similarity at that text length, the prediction is rejected and ``language`` is ``und``.
        Null texts, texts without letters, and all texts scored by a model fitted on empty input get
        ``und`` in both fields, with similarity 0.
        """

        def classify(
            text: str, letter_table: np.ndarray
        ) -> tuple[str, str, float, bool]:
            if not len(self.languages) or not regex.search(LETTER, text):
                return UNDETERMINED, UNDETERMINED, 0.0, True
            buckets, weights = _tfidf_vector(text, letter_table, self.idf)
            similarities = weights @ self.centroids.take(buckets, axis=0)
            best_idx = similarities.argmax()
            nearest = str(self.languages[best_idx])
            similarity = min(1.0, float(similarities[best_idx]))
            rejected = bool(
                similarity
                < tolerance
                * np.interp(len(buckets), LENGTH_STEPS, self.usual[best_idx])
            )
            return UNDETERMINED if rejected else nearest, nearest, similarity, rejected

        @arrow_udf(PREDICTION_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            letter_table = _build_letter_table()
            columns = zip(*(classify(text.as_py(), letter_table) for text in texts))
            return pa.StructArray.from_arrays(
                columns, ["language", "nearest", "similarity", "rejected"]
            )

        return identify_language(to_valid_utf8(text_column))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single file, overwriting any existing one."""
        storage.write_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        return cls(**storage.read_arrays(spark, path))


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter and mark code points to themselves, and all others to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.full(len(code_points), ord(" "), np.uint32)
    for match in regex.finditer(
        r"[\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        table[match.start() : match.end()] = code_points[match.start() : match.end()]
    return table


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of a text's character n-grams, collapsing word separators to one space."""
    code_points = letter_table.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    is_letter = code_points != ord(" ")
    code_points = code_points[
        is_letter | np.concatenate([[True], is_letter[:-1]])
    ].astype(np.uint64)
    hashes = [code_points * np.uint64(HASH_MULTIPLIER)]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append(
            (hashes[-1][:-1] + code_points[length:]) * np.uint64(HASH_MULTIPLIER)
        )
    buckets = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return np.unique(buckets, return_counts=True)


def _tfidf_vector(
    text: str, letter_table: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's L2-normalised sublinear TF-IDF vector as bucket indices and weights."""
    buckets, counts = _count_ngrams(text, letter_table)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / np.linalg.norm(weights)


def _compute_idf(rows: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each bucket. One extra bucket tracks the total document count."""

    def count_partition(batches: Batches) -> Batches:
        letter_table = _build_letter_table()
        doc_freqs = np.zeros(NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_freqs[NUM_BUCKETS] += len(batch)
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py(), letter_table)[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = rows.select("text").mapInArrow(
        count_partition, "bucket bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(NUM_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (
        np.log((1 + doc_freqs[NUM_BUCKETS]) / (1 + doc_freqs[:NUM_BUCKETS])) + 1
    ).astype(np.float32)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], max_clusters: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse unit vectors using k-means++ initialisation.

    Return the unit centroids and each vector's cosine similarity to its nearest centroid.
    """
    lengths = np.array([len(buckets) for buckets, _ in vectors])
    buckets, weights = map(np.concatenate, zip(*vectors))
    vector_idx = np.repeat(np.arange(len(vectors)), lengths)

    def compute_centroid(member_mask: np.ndarray) -> np.ndarray:
        total = np.bincount(buckets, weights * member_mask[vector_idx], NUM_BUCKETS)
        return (total / np.linalg.norm(total)).astype(np.float32)

    def compute_similarities(centroid: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            centroid[buckets] * weights, np.cumsum(lengths) - lengths
        )

    rng = np.random.default_rng(seed)
    similarities = np.zeros((0, len(vectors)))
    # Cap the number of clusters so that centroids do not overfit to individual texts.
    for _ in range(max(1, min(max_clusters, len(vectors) // 8))):
        sampling_weights = (
            np.maximum(1 - similarities.max(axis=0, initial=0), 1e-9) ** 2
        )
        seed_mask = np.arange(len(vectors)) == rng.choice(
            len(vectors), p=sampling_weights / sampling_weights.sum()
        )
        similarities = np.vstack(
            [similarities, compute_similarities(compute_centroid(seed_mask))]
        )
    for _ in range(KMEANS_ITERATIONS):
        assignments = similarities.argmax(axis=0)
        centroids = np.array(
            [
                compute_centroid(assignments == cluster)
                for cluster in np.unique(assignments)
            ]
        )
        similarities = np.array(
            [compute_similarities(centroid) for centroid in centroids]
        )
        if (similarities.argmax(axis=0) == assignments).all():
            break
    return centroids, similarities.max(axis=0)


def _median_similarity_by_length(
    lengths: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Interpolate the median similarity at ``LENGTH_STEPS``, since short texts score low against every centroid."""
    bins = np.searchsorted(LENGTH_STEPS, lengths)
    medians = [
        (np.median(lengths[bins == bin_id]), np.median(similarities[bins == bin_id]))
        for bin_id in set(bins)
    ]
    return np.interp(LENGTH_STEPS, *zip((0, 0), *sorted(medians)))
