"""Corpus queries with production settings, run against a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``. Every query does a full table scan.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    raise_error,
    sha2,
    when,
)

from reviewsift.frames import materialize, scratch_folder, create_small_df
from reviewsift.llm import exact_dedup, sharding, simhash, urls, warc
from reviewsift.llm.byte_bpe import Tokenizer
from reviewsift.llm.flow import Source, allocate_budget
from reviewsift.llm.language_id import LanguageModel
from reviewsift.llm.mixing import Corpus
from reviewsift.llm.toxicity import ToxicityModel
from reviewsift.llm.vector_search import VectorIndex
from reviewsift.sources.tables import read_table

NUM_SHARDS = 16
URL_RULES = (
    urls.ListedRule(urls.ALLOW, "com", "/"),
    urls.ListedRule(urls.BLOCK, "example.com", "/en/"),
    urls.ListedRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.ListedRule(urls.BLOCK, "net", "/es/"),
    urls.ListedRule(urls.BLOCK, "net", "/fr/"),
)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
NEIGHBOURS, QUERY_STEP = 20, 20
# Weights cycle over the sources in order; the budget is a multiple of the total word count.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, using 16 shards balanced by row count."""
    content = coalesce("text", lit("")).cast("binary")
    doc_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = sharding.assign_shards(doc_stats_df, NUM_SHARDS)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing duplicates as revisit records, and read back each record's metadata."""
    columns = "page_id", "payload_bytes", "payload_digest", "record_type"
    validated_type = when(col("error").isNull(), col("record_type")).otherwise(
        raise_error(col("error"))
    )
    with scratch_folder(spark) as temp_dir:
        warc.write_archives(
            read_table(spark, data_dir, "pages"), f"{temp_dir}/archives"
        )
        records_df = warc.read_archives(spark, f"{temp_dir}/archives").withColumn(
            "record_type", validated_type
        )
        metadata_df = materialize(
            records_df.select(*columns, "record_id", "refers_to_id")
        )
    return warc.resolve_revisits(metadata_df).select(*columns, "refers_to")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the rule list, falling back to rules mined from the list's verdicts."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    matched_rule = urls.match_listed_rule(
        urls.extract_host(col("url")), urls.extract_path(col("url")), URL_RULES
    )
    mined_rules = urls.mine_rules(
        pages_df.select("url", matched_rule["verdict"].alias("verdict"))
    )
    return urls.classify_urls(pages_df, mined_rules, URL_RULES).drop("url")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenized_df = load_tokenizer().round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    components_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    docs_df = read_table(spark, data_dir, "documents")
    is_holdout = _assign_fold(4) == 2
    model = LanguageModel.fit(docs_df.filter(~is_holdout))
    return docs_df.select(
        "doc_id", is_holdout.alias("held_out"), model.predict().alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.nearest").alias("lang_pred"),
        col("found.similarity").alias("score"),
        "found.rejected",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical row among those with the same whitespace-normalised text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors_df).search(
        vectors_df.filter(col("vec_id") % QUERY_STEP == 0), NEIGHBOURS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words selected from each document for the mixture, with its source's size and target."""
    corpus = Corpus.of(read_table(spark, data_dir, "documents"))
    targets = compute_mixture_targets(corpus)
    source_targets_df = create_small_df(
        spark,
        (
            ([source], size, targets[source])
            for source, size in corpus.source_sizes.items()
        ),
        "sources array<string>, source_size bigint, target double",
    )
    selected_df = corpus.select(targets, MAX_REPEATS).join(
        broadcast(source_targets_df), "sources"
    )
    return selected_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    score = fit_toxicity_model(spark, data_dir).score().alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level tokenizer. The directory defaults to the TOKENIZER_DIR environment variable."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def compute_mixture_targets(corpus: Corpus) -> dict[Source, float]:
    """Allocate 150% of the word count across sources with cyclic weights 5, 2, 1, capping each at twice its size."""
    sizes = corpus.source_sizes
    return allocate_budget(
        sizes,
        dict(zip(sizes, cycle(MIX_WEIGHTS))),
        MIX_BUDGET * corpus.words,
        MAX_REPEATS,
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents, excluding the 20% holdout."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels_df)


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
