"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression over word, recurring stem and length features, regularised by counterfactual logit
pairing (Garg et al., 2019): swapping an identity term in a labelled sentence should not change its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    explode,
    inline,
    lit,
    log,
    when,
    xxhash64,
)

from reviewsift.frames import scratch
from reviewsift.llm.batches import map_column_in_arrow, to_valid_utf8
from reviewsift.llm.groups import sample_per_class, seeded_uniform, join_by_id
from reviewsift.sources import storage

# Non-pejorative identity terms, grouped by category. Terms are only swapped within their own group.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "japanese", "canadian", "nigerian"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("she", "he"),
)
# Every term is also swapped for this generic word, so that merely mentioning an identity is not scored as toxic.
NEUTRAL_TERM = "someone"

WORD = regex.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?\n]")
# Intercept feature added to every text. Its name cannot collide with a word.
BIAS = "<bias>"
# Feature n is set for texts with at least 2^n distinct words, where an incidental match is weaker evidence.
LENGTH_FEATURES = {power: f"<{1 << power} words>" for power in range(5, 21)}
STEM_LENGTHS = range(4, 8)
EXAMPLES_PER_TASK = 100_000


def extract_words(text: str) -> set[str]:
    """Return the distinct lowercased words in a text."""
    words = set(text.lower().split())
    # Most whitespace-delimited tokens are purely alphabetic and can skip the regex.
    non_alpha_tokens = [token for token in words if not token.isalpha()]
    words.difference_update(non_alpha_tokens)
    words.update(WORD.findall(" ".join(non_alpha_tokens)))
    return words


def extract_recurring_stems(words: Iterable[str]) -> set[str]:
    """Return the prefixes shared by at least two of the given distinct words, formatted like ``idiot-``.

    These let the model generalise from known forms of an insult to its other inflections and compounds.
    """
    stem_counts = Counter(
        word[:length]
        for word in words
        for length in STEM_LENGTHS
        if length <= len(word)
    )
    return {f"{stem}-" for stem, count in stem_counts.items() if count > 1}


def extract_length_features(words: set[str]) -> set[str]:
    """Return the threshold features that encode a text's distinct word count."""
    return {
        feature for power, feature in LENGTH_FEATURES.items() if len(words) >> power
    }


def generate_counterfactuals(
    sentence: str, term_groups: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, float]]:
    """Yield weighted variants of a lowercase sentence with one identity term swapped. Weights sum to 1 per term."""
    for term in sorted(term_groups.keys() & extract_words(sentence)):
        replacements = [
            replacement for replacement in term_groups[term] if replacement != term
        ]
        segments = regex.split(rf"\b{regex.escape(term)}\b", sentence)
        yield NEUTRAL_TERM.join(segments), 0.5 if replacements else 1.0
        for replacement in replacements:
            yield replacement.join(segments), 0.5 / len(replacements)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model whose logit is ``bias`` plus the weights of the word, stem and length features."""

    weights: dict[str, float]
    bias: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        *,
        pairing: float = 10.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        examples_per_class: int = 25_000,
        max_words: int = 20_000,
        min_g_statistic: float = 10.8,
        l2_penalty: float = 0.05,
        seed: int = 42,
    ) -> ToxicityModel:
        """Fit a model on ``docs_df`` (``doc_id``, ``text``) and ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1).

        A seeded sample of at most ``examples_per_class`` full texts per class is reweighted to the original class
        distribution. The vocabulary includes the identity terms and the ``max_words`` words and stems most associated
        with toxicity, with a G-test score of at least ``min_g_statistic``. ``pairing`` is the weight of each
        counterfactual's logit pairing penalty relative to the loss of one example; 0 disables it. Stems of identity
        terms are excluded from the features so that the model cannot use them to bypass the penalty.

        Labels are deduplicated, and those that are not 0 or 1 or have no matching document are ignored. If either
        class is then missing, the model always predicts the smoothed toxic label rate (0.25 if there are no labels).
        """
        spark = docs_df.sparkSession
        term_groups = {term: group for group in identity_terms for term in group}
        valid_labels_df = (
            labels_df.select("doc_id", col("toxic").cast("int"))
            .filter(col("toxic").isin(0, 1))
            .distinct()
        )
        with scratch(spark) as checkpoint:
            valid_labels_df = checkpoint(
                valid_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
            )
            class_counts = Counter(
                dict(valid_labels_df.groupBy("toxic").count().collect())
            )
            if len(class_counts) < 2:
                return cls(
                    {}, math.log((class_counts[1] + 0.5) / (class_counts[0] + 1.5))
                )

            sample_df = checkpoint(
                sample_per_class(
                    valid_labels_df,
                    "toxic",
                    seeded_uniform(seed, "doc_id"),
                    examples_per_class,
                    2,
                )
            )
            examples_df = checkpoint(
                _extract_features(
                    join_by_id(
                        docs_df.select("doc_id", "text"), sample_df, "doc_id", "inner"
                    ),
                    term_groups,
                )
            )
            sample_counts = Counter(
                dict(examples_df.groupBy("toxic").count().collect())
            )
            toxic_words = _select_toxic_words(
                examples_df, sample_counts, max_words, min_g_statistic
            )
            vocabulary = sorted(
                {
                    *toxic_words,
                    *term_groups,
                    BIAS,
                    *(LENGTH_FEATURES.values() if toxic_words else ()),
                }
            )
            class_weights = [
                class_counts[label]
                / class_counts.total()
                * sample_counts.total()
                / sample_counts[label]
                for label in (0, 1)
            ]

            vectoriser = CountVectorizerModel.from_vocabulary(
                vocabulary, "words", "features", binary=True
            )
            labelled_df = vectoriser.transform(
                examples_df.withColumn("words", array_append("words", BIAS))
            ).select(
                "features",
                col("toxic").alias("label"),
                lit(class_weights)[col("toxic")].alias("weight"),
            )
            penalty_rows = _build_pairing_penalty_rows(
                examples_df, vocabulary, pairing, sample_counts.total()
            )
            train_df = labelled_df.union(
                spark.createDataFrame(penalty_rows, labelled_df.schema)
            )
            total_weight = sample_counts.total() + sum(
                weight for *_, weight in penalty_rows
            )
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=l2_penalty / total_weight,
                fitIntercept=False,
                standardization=False,
                tol=1e-7,
            )
            # Deterministic partitioning and sorting make the solver sum gradients in the same order on every run.
            num_partitions = math.ceil(sample_counts.total() / EXAMPLES_PER_TASK)
            model = estimator.fit(
                train_df.repartition(num_partitions).sortWithinPartitions(
                    xxhash64(*train_df.columns)
                )
            )
        coefficients = dict(zip(vocabulary, model.coefficients.toArray().tolist()))
        return cls(
            {
                word: weight
                for word, weight in coefficients.items()
                if weight and word != BIAS
            },
            coefficients[BIAS],
        )

    def score(self, text_column: str = "text") -> Column:
        """Return the toxicity probability of each full text. Null or empty text is scored as having no known words."""
        min_stem_length = STEM_LENGTHS.start
        stem_prefixes = {
            feature[:min_stem_length]
            for feature in self.weights
            if feature.endswith("-")
        }

        def predict_probability(text: str) -> float:
            words = extract_words(text)
            stems = extract_recurring_stems(
                [word for word in words if word[:min_stem_length] in stem_prefixes]
            )
            words.update(stems, extract_length_features(words))
            logit = self.bias + math.fsum(
                self.weights[feature] for feature in self.weights.keys() & words
            )
            return (1 + math.tanh(logit / 2)) / 2

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                [predict_probability(text.as_py()) for text in texts], pa.float64()
            )

        return toxicity(to_valid_utf8(text_column))

    def drop_toxic(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, unchanged and without a shuffle."""
        return docs_df.filter(self.score() < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, overwriting any existing file."""
        storage.write_json(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        return cls(**storage.read_json(spark, path))


def _extract_features(
    examples_df: DataFrame, term_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace ``text`` with ``words`` (features) and ``swaps`` (word diffs between sentences and counterfactuals)."""
    identity_stems = {
        f"{term[:length]}-"
        for term in (*term_groups, NEUTRAL_TERM)
        for length in STEM_LENGTHS
    }

    def extract_swaps(
        text: str,
    ) -> list[tuple[tuple[str, ...], tuple[str, ...], float]]:
        swaps = Counter()
        for sentence in SENTENCE_END.split(text.lower()):
            for variant, weight in generate_counterfactuals(sentence, term_groups):
                original_words = extract_words(sentence)
                variant_words = extract_words(variant)
                swaps[
                    tuple(original_words - variant_words),
                    tuple(variant_words - original_words),
                ] += weight
        return [(*diff, weight) for diff, weight in swaps.items()]

    def extract_batch_features(texts: pa.Array) -> list[list]:
        tokenized = [(text, extract_words(text)) for text in texts.to_pylist()]
        swaps = [
            extract_swaps(text) if term_groups.keys() & words else []
            for text, words in tokenized
        ]
        features = [
            [
                *words,
                *(extract_recurring_stems(words) - identity_stems),
                *extract_length_features(words),
            ]
            for _, words in tokenized
        ]
        return [features, swaps]

    schema = "words array<string>, swaps array<struct<lost: array<string>, gained: array<string>, weight: double>>"
    return map_column_in_arrow(
        examples_df, to_valid_utf8(), "text", lambda: extract_batch_features, schema
    )


def _select_toxic_words(
    examples_df: DataFrame, class_counts: Counter, limit: int, min_g_statistic: float
) -> list[str]:
    """Select the words overrepresented in toxic texts, ranked by a G-test on the word/label contingency table."""
    grouped_by_word = examples_df.select(
        explode("words").alias("word"), "toxic"
    ).groupBy("word")
    counts_df = grouped_by_word.agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    toxic_count = col("toxic")
    doc_count = col("texts")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0.0)
            for count in (successes, trials - successes)
        )

    alt_log_likelihood = log_likelihood(toxic_count, doc_count) + log_likelihood(
        class_counts[1] - toxic_count, class_counts.total() - doc_count
    )
    g_statistic = 2 * (
        alt_log_likelihood
        - log_likelihood(lit(class_counts[1]), lit(class_counts.total()))
    )
    toxic_words_df = counts_df.filter(
        (toxic_count / doc_count > class_counts[1] / class_counts.total())
        & (g_statistic >= min_g_statistic)
    )
    return [
        row.word
        for row in toxic_words_df.orderBy(g_statistic.desc(), "word")
        .limit(limit)
        .collect()
    ]


def _build_pairing_penalty_rows(
    examples_df: DataFrame, vocabulary: list[str], pairing: float, num_examples: int
) -> list[tuple]:
    """Encode the logit pairing penalty as training rows, at most four per pair of swappable terms.

    Scoring a sentence's feature vector minus its counterfactual's gives their logit difference, z. Including that
    vector once with each label adds the loss 2 log(2 cosh(z / 2)), which is minimised at z = 0 and grows like |z|.
    These rows must not have an intercept, so the bias is modelled as a feature. MLlib ignores zero-variance
    features, so all-zero rows are included to make the bias vary; they only add a constant to the loss.
    """
    swaps_df = (
        examples_df.select(inline("swaps"))
        .groupBy("lost", "gained")
        .agg(F.round(F.sum("weight"), 6))
    )
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    differences = [({}, num_examples / 2)]
    for removed, added, weight in swaps_df.collect():
        signs = {**dict.fromkeys(removed, 1.0), **dict.fromkeys(added, -1.0)}
        differences.append(
            (
                {
                    word_to_index[word]: sign
                    for word, sign in signs.items()
                    if word in word_to_index
                },
                pairing * weight,
            )
        )
    return [
        (Vectors.sparse(len(vocabulary), entries), label, weight)
        for entries, weight in differences
        for label in (0, 1)
    ]
