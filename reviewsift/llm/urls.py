"""URL filtering with native DataFrame operations: a curated rule list, and association rules mined from labels."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from reviewsift.frames import materialize, scratch, union_all
from reviewsift.llm.batches import columns_except
from reviewsift.llm.groups import salted_left_join

ALLOW, BLOCK = "allow", "block"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
RULE_SCHEMA = "tokens array<string>, anchor string, verdict string, support double, confidence double"
COUNT_SCHEMA = "tokens array<string>, verdict string, hits bigint, urls bigint"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")
MAX_BROADCAST_ROWS = 100_000


class ListedRule(NamedTuple):
    """An allow or block rule for paths with the prefix ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 1)
    return translate(host, UPPER_CASE, UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase tokens, each prefixed with its component, such as ``path:casino``."""
    query = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH + r"\?([^#]*)", 3)

    def tokenize(prefix: str, component: Column) -> Column:
        words = regexp_extract_all(lower(component), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    token_arrays = (
        tokenize("host", extract_host(url)),
        tokenize("path", extract_path(url)),
        tokenize("query", query),
    )
    return array_distinct(concat(*token_arrays))


def match_listed_rule(
    host: Column, path: Column, listed_rules: Iterable[ListedRule]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching listed rule, or null. Ties resolve to block."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            listed_rules,
            key=lambda rule: (len(rule.host + rule.path), rule),
            reverse=True,
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def mine_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.01,
    min_count: int = 5,
    min_confidence: float = 0.95,
    min_tokens: int = 1,
    max_tokens: int = 3,
    basket_size: int = 10,
) -> DataFrame:
    """Mine association rules from token sets to verdicts, using all rows of ``url`` and ``verdict``.

    Returns ``tokens``, ``anchor`` (the rarest token), ``verdict``, ``support`` and ``confidence``. A rule
    must hold for at least ``min_support`` of the URLs and ``min_count`` URLs, and have higher confidence
    than every rule formed by removing one of its tokens. Rows with a null URL, or a verdict other than
    allow or block, are ignored. Rows are deduplicated, so a single frequently fetched URL cannot create
    a rule. Empty input produces no rules.

    FP-growth enumerates every subset of a frequent basket, so it only runs on URLs with at most
    ``basket_size`` frequent tokens. Itemsets of tokens from longer URLs are counted level-wise instead,
    over all URLs. ``basket_size`` therefore affects performance but not the result.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    with scratch(spark) as persist:
        distinct_df = valid_df.select("url", col("verdict").alias("label")).distinct()
        examples = persist(distinct_df.withColumn("found", tokenize_url(col("url"))))
        total, blocked_count = examples.agg(
            count("*"), count_if(col("label") == BLOCK)
        ).first()
        min_hits = max(1, min_count, math.ceil(min_support * total))
        if min_hits > total:
            return _create_empty_df(spark, RULE_SCHEMA)

        occurrences = examples.select(explode("found").alias("token"))
        frequent_tokens = persist(
            occurrences.groupBy("token").count().filter(col("count") >= min_hits)
        )
        baskets = persist(_build_baskets(examples, frequent_tokens))
        is_oversized = F.size("basket") > basket_size
        counts = _count_itemsets_fp_growth(
            baskets.filter(~is_oversized), min_hits, max_tokens, persist
        )
        if not (oversized_baskets := baskets.filter(is_oversized)).isEmpty():
            # An itemset's FP-growth count is complete if one of its tokens appears in no oversized basket.
            recount_tokens = persist(
                oversized_baskets.select(explode("basket").alias("token")).distinct()
            )
            complete_counts = counts.withColumn("token", explode("tokens")).join(
                recount_tokens, "token", "left_anti"
            )
            levelwise_counts = _count_itemsets_levelwise(
                _build_baskets(examples, recount_tokens),
                min_hits,
                min_tokens,
                max_tokens,
                persist,
            )
            counts = (
                complete_counts.drop("token").distinct().unionByName(levelwise_counts)
            )

        scored = counts.withColumns(
            {"support": col("hits") / total, "confidence": col("hits") / col("urls")}
        )
        confident_rules = scored.filter(
            (col("confidence") >= min_confidence) & (F.size("tokens") >= min_tokens)
        )
        return materialize(
            _with_anchor(_drop_redundant_rules(confident_rules), frequent_tokens)
        )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Iterable[ListedRule] = (),
    *,
    default: str = ALLOW,
    id_column: str = "page_id",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to rows with a ``url``.

    The longest matching listed rule takes precedence and is reported in ``rule``. Otherwise the mined
    rule with the highest confidence, then support, applies, with ties resolving to block. If no rule
    matches, the verdict is ``default``. A null, empty or malformed URL has an empty host and path and
    gets the default. URLs are never truncated, and duplicate rows are preserved. Other columns pass
    through unless a result column replaces them.
    """
    url = coalesce("url", lit(""))
    parsed_df = pages.select(
        struct(*columns_except(pages, RESULT_COLUMNS)).alias("row"),
        col(id_column).alias("id"),
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ).withColumn("listed", match_listed_rule(col("host"), col("path"), listed_rules))

    unmatched_urls = parsed_df.filter(col("listed").isNull()).select("url").distinct()
    best_matches = (
        _match_mined_rules(
            unmatched_urls.withColumn("found", tokenize_url(col("url"))), mined_rules
        )
        .groupBy("url")
        .agg(F.max(struct("confidence", "support", "verdict", "tokens")).alias("mined"))
    )
    return salted_left_join(parsed_df, best_matches, "url", "id").select(
        "row.*",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", "mined.verdict", lit(default)).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to the rules they satisfy, using an inverted index from anchor token to rule."""
    postings = _broadcast_or_salted_join(
        urls.withColumn("anchor", explode("found")), rules, "anchor", "url"
    )
    return postings.filter(
        forall("tokens", lambda token: array_contains("found", token))
    )


def _broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Inner join to a materialized lookup table on a possibly skewed key: broadcast if small, otherwise salt."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), join_key)
    return (
        salted_left_join(
            df, lookup_df.withColumn("_joined", lit(True)), join_key, salt_column
        )
        .filter("_joined")
        .drop("_joined")
    )


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0).select(from_json(lit("{}"), schema).alias("row")).select("row.*")
    )


def _build_baskets(examples: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the ``label`` and sorted ``basket`` of matching tokens for each URL containing any of ``tokens``."""
    occurrences = _broadcast_or_salted_join(
        examples.select("url", "label", explode("found").alias("token")),
        tokens,
        "token",
        "url",
    )
    return (
        occurrences.groupBy("url", "label")
        .agg(sort_array(collect_list("token")).alias("basket"))
        .drop("url")
    )


def _count_itemsets_fp_growth(
    baskets: DataFrame,
    min_hits: int,
    max_tokens: int,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count frequent pairs of ``tokens`` and ``verdict`` with FP-growth.

    ``urls`` is the number of URLs containing the tokens, and ``hits`` is how many of those have the verdict.
    """
    basket_count = baskets.count()
    if basket_count < min_hits:
        return _create_empty_df(baskets.sparkSession, COUNT_SCHEMA)
    fp_growth = FPGrowth(minSupport=(min_hits - 0.5) / basket_count)
    itemsets = fp_growth.fit(
        baskets.select(array_append("basket", col("label")).alias("items"))
    ).freqItemsets
    verdicts = lit([ALLOW, BLOCK])
    counts = persist(itemsets.filter(F.size("items") <= max_tokens + 1)).select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        get(array_intersect("items", verdicts), 0).alias("verdict"),
        col("freq").alias("hits"),
    )
    antecedents = counts.filter(col("verdict").isNull()).select(
        "tokens", col("hits").alias("urls")
    )
    return counts.dropna(subset="verdict").join(antecedents, "tokens")


def _count_itemsets_levelwise(
    baskets: DataFrame,
    min_hits: int,
    min_tokens: int,
    max_tokens: int,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count itemsets like :func:`_count_itemsets_fp_growth`, adding one token at a time to allow any basket size.

    An itemset is not extended once all its URLs have the same label, or if its last token did not
    reduce the URL count, since every longer rule would be redundant.
    """
    urls, blocked = col("urls"), col("blocked")
    basket_counts = baskets.groupBy(col("basket").alias("rest")).agg(
        count("*").alias("urls"), count_if(col("label") == BLOCK).alias("blocked")
    )
    prefixes = persist(basket_counts).withColumns(
        {"tokens": array().cast("array<string>"), "stem_urls": lit(0)}
    )
    levels = []
    for size in range(1, max_tokens + 1):
        candidates = prefixes.select(
            "*", posexplode("rest").alias("place", "token")
        ).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
            "stem_urls",
            "urls",
            "blocked",
        )
        counts = candidates.groupBy("tokens", "stem_urls").agg(
            F.sum(urls).alias("urls"), F.sum(blocked).alias("blocked")
        )
        levels.append(
            level := persist(
                counts.filter(greatest(blocked, urls - blocked) >= min_hits)
            )
        )
        if size >= min_tokens:
            level = level.filter(
                blocked.between(1, urls - 1) & (urls != col("stem_urls"))
            )
        prefixes = _broadcast_or_salted_join(
            candidates.drop("stem_urls"),
            level.select("tokens", urls.alias("stem_urls")),
            "tokens",
            "rest",
        )
    by_verdict = explode(
        create_map(lit(BLOCK), blocked, lit(ALLOW), urls - blocked)
    ).alias("verdict", "hits")
    return (
        union_all(levels)
        .select("tokens", by_verdict, "urls")
        .filter(col("hits") >= min_hits)
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if removing one of its tokens gives a rule with equal or higher confidence."""
    subsets = explode(transform("tokens", lambda token: array_remove("tokens", token)))
    parent_rules = rules.select(
        col("tokens").alias("shorter"), "verdict", col("confidence").alias("rival")
    )
    return (
        rules.withColumn("shorter", subsets)
        .join(parent_rules, ["shorter", "verdict"], "left")
        .groupBy("tokens", "verdict", "support", "confidence")
        .agg(coalesce(F.max("rival"), lit(0.0)).alias("rival"))
        .filter(col("confidence") > col("rival"))
    )


def _with_anchor(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add each rule's rarest token as its ``anchor``, which keeps the posting lists of common tokens short."""
    rule_tokens = rules.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    rarest_token = F.min(struct("count", "token"))["token"].alias("anchor")
    anchored_rules = rule_tokens.groupBy(
        "tokens", "verdict", "support", "confidence"
    ).agg(rarest_token)
    return anchored_rules.select("tokens", "anchor", "verdict", "support", "confidence")
