"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared folder,
so losing an executor never recomputes an earlier stage. Every stage handles nulls, empty and very
long texts, duplicate rows and empty input, and passes extra columns through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from reviewsift.frames import materialize, scratch
from reviewsift.llm import exact_dedup, mixing, queries, simhash
from reviewsift.sources.tables import read_table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted on the labels in ``sf_dir``. Null and empty texts pass."""
    _set_default_arrow_batch_size(spark)
    return queries.fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash component, keeping the smallest id. Texts without words form one component."""
    _set_default_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to meet per-source targets. Texts without words are dropped."""
    corpus = mixing.Corpus.of(docs)
    return corpus.mix(queries.compute_mixture_targets(corpus), queries.MAX_REPEATS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded tokens.

    Null text is encoded as an empty string. Existing columns with the output names are overwritten.
    """
    _set_default_arrow_batch_size(spark)
    encoded_df = queries.load_tokenizer().round_trip(docs)
    derived_cols = {
        "n_tokens": size("token_ids").cast("bigint"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(derived_cols).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Each batch is buffered several times off-heap, so Spark's default of 64 MB strains small executors.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
