"""Job entry points that take input and output paths. Each public function is also a CLI command.

Paths can be on any file system that Spark supports. A topic is ``kafka://<servers>/<name>``
or a folder. Results are written to named subfolders of ``output``; its other contents are not modified.

Streaming commands stop after processing all available data, unless given a trigger ``interval`` such as
``10 seconds``, in which case they run until interrupted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewsift.frames import create_small_df
from reviewsift.functions.wording import ENGLISH
from reviewsift.models.bundle import Bundle
from reviewsift.operators import items, sampling
from reviewsift.plans import clustering, collection, datasets, scoring, training
from reviewsift.sources import deliveries, tables
from reviewsift.sources.csv_files import (
    LATIN_1,
    UTF_8,
    load_csv,
    read_csv,
    read_reviews,
    write_csv,
)
from reviewsift.sources.dumps import read_dump
from reviewsift.sources.files import read_product_list, read_whole_files
from reviewsift.sources.topics import open_topic, publish
from reviewsift.streaming import messages, monitoring, services
from reviewsift.streaming.runner import until_signalled
from reviewsift.streaming.verdicts import VERDICT_SCHEMA

log = logging.getLogger(__name__)


def collect(
    spark: SparkSession, product_list: str, item_store: str, topic: str, output: str
) -> DataFrame:
    """Read the listed products' items from a Parquet store, save them, and publish their pages."""
    products_df = read_product_list(spark, product_list)
    items_df = spark.read.parquet(item_store)
    return collection.collect_products(
        products_df, items_df, open_topic(spark, topic), output
    )


def convert(spark: SparkSession, dump: str, output: str) -> int:
    """Convert a JSON dump of scraped items to the review CSV format and return the review count."""
    return collection.convert_items(read_dump(spark, dump), output).converted


def validate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the encoding, size, text column and label source of each CSV file in a folder."""
    return deliveries.from_folder(spark, folder).report


def ingest(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of CSV files with mixed encodings and headers into one Parquet table."""
    return collection.ingest(deliveries.from_folder(spark, folder), output)


def ingest_dumps(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load well-formed reviews from a folder of JSON dumps into one Parquet table and report on each file."""
    return collection.ingest_dumps(read_whole_files(spark, folder), output).report


def combine(
    spark: SparkSession,
    labelled: str,
    unlabelled: str,
    output: str,
    encoding: str = UTF_8,
) -> None:
    """Union two review CSVs, labelling the second as original if it has no labels."""
    datasets.combine_files(
        read_csv(spark, labelled, encoding),
        read_csv(spark, unlabelled, encoding),
        output,
    )


def audit(spark: SparkSession, dataset: str, encoding: str = LATIN_1) -> DataFrame:
    """Check a training CSV for missing labels, class imbalance and label leakage through metadata."""
    return datasets.audit_labels(read_csv(spark, dataset, encoding))


def split(
    spark: SparkSession, dataset: str, output: str, encoding: str = LATIN_1
) -> None:
    """Split a labelled CSV 80/20 into train and test CSVs, stratified by class."""
    datasets.split_file(read_reviews(spark, dataset, encoding), output)


def pseudo_label(
    spark: SparkSession,
    dataset: str,
    output: str,
    encoding: str = LATIN_1,
    stop_words: str | None = None,
) -> DataFrame:
    """Pseudo-label a review CSV using clustering only, and save the fitted models."""
    reviews_df = read_reviews(spark, dataset, encoding)
    return clustering.pseudo_label(
        reviews_df, _load_stop_words(spark, stop_words), output
    )


def vectorise(
    spark: SparkSession,
    dataset: str,
    output: str,
    unlabelled: str | None = None,
    encoding: str = LATIN_1,
    stop_words: str | None = None,
) -> None:
    """Build vectorised training and validation sets from a CSV, optionally augmented with an unlabelled one."""
    reviews_df = read_reviews(spark, dataset, encoding)
    stop_word_list = _load_stop_words(spark, stop_words)
    if unlabelled is None:
        datasets.build_training_set(reviews_df, stop_word_list, output)
    else:
        datasets.build_augmented_training_set(
            reviews_df,
            read_reviews(spark, unlabelled, encoding),
            stop_word_list,
            output,
        )


def train(
    spark: SparkSession,
    dataset: str,
    output: str,
    encoding: str = LATIN_1,
    stop_words: str | None = None,
    skip_reports: bool = False,
) -> DataFrame:
    """Train, tune and save the ensemble from a CSV, write its reports, and count rows by role and label."""
    train_fn = training.train if skip_reports else training.train_and_report
    run = train_fn(
        read_reviews(spark, dataset, encoding),
        _load_stop_words(spark, stop_words),
        output,
    )
    return run.reviews.groupBy("role", "label").count()


def score(
    spark: SparkSession,
    bundle: str,
    output: str,
    reviews: str | None = None,
    encoding: str = UTF_8,
    lexicon: str | None = None,
) -> DataFrame:
    """Score and explain a review CSV, defaulting to the test set held out during training."""
    model = Bundle.load(spark, bundle, with_clusters=False)
    location = reviews or model.reserved_test
    if location is None:
        raise ValueError(
            "This bundle has no reserved test file, so name the reviews to score"
        )
    return scoring.score_reviews(
        load_csv(spark, location, encoding),
        model,
        _load_lexicon(spark, lexicon),
        output,
    )


def score_dump(
    spark: SparkSession, bundle: str, dump: str, output: str, lexicon: str | None = None
) -> DataFrame:
    """Convert a JSON dump of scraped items, then score and explain its reviews."""
    model = Bundle.load(spark, bundle, with_clusters=False)
    return scoring.score_items(
        read_dump(spark, dump), model, _load_lexicon(spark, lexicon), output
    )


def screen(
    spark: SparkSession,
    bundle: str,
    product_list: str,
    item_store: str,
    output: str,
    per_product: int = items.RECENT_REVIEWS,
    lexicon: str | None = None,
) -> DataFrame:
    """Read the latest reviews for each listed product from a Parquet store, then score and explain them."""
    model = Bundle.load(spark, bundle, with_clusters=False)
    products_df = read_product_list(spark, product_list)
    items_df = spark.read.parquet(item_store)
    return scoring.screen_products(
        products_df, items_df, model, _load_lexicon(spark, lexicon), output, per_product
    )


def analyse(spark: SparkSession, bundle: str, reviews: str, output: str) -> DataFrame:
    """Classify and explain each review in a CSV file or folder, using per-cluster models where available."""
    return scoring.analyse_files(
        deliveries.from_folder(spark, reviews), Bundle.load(spark, bundle), output
    )


def explain(
    spark: SparkSession, bundle: str, reviews: str, output: str, encoding: str = UTF_8
) -> None:
    """Write the tuned ensemble's human-readable predictions for a review CSV, with phrase-based explanations."""
    model = Bundle.load(spark, bundle, with_clusters=False)
    write_csv(
        scoring.explain(load_csv(spark, reviews, encoding), model),
        f"{output}/explanations",
    )


def publish_texts(
    spark: SparkSession,
    reviews: str,
    topic: str,
    sample: int | None = None,
    encoding: str = UTF_8,
) -> int:
    """Publish a review CSV, or a random sample of it, as flat messages and return the message count."""
    if sample is None:
        reviews_df = read_csv(spark, reviews, encoding)
    else:
        reviews_df = sampling.sample(
            read_reviews(spark, reviews, encoding), sampling.ticket("sample"), sample
        )
    return publish(messages.flat_messages(reviews_df), open_topic(spark, topic))


def publish_envelopes(spark: SparkSession, reviews: str, topic: str) -> int:
    """Publish the twelve-column review CSV as product envelopes and return the message count."""
    reviews_df = items.from_csv_headings(read_csv(spark, reviews))
    return publish(messages.envelopes(reviews_df), open_topic(spark, topic))


def preview(
    spark: SparkSession, topic: str, output: str, interval: str | None = None
) -> None:
    """Consume a topic, printing and storing a truncated preview of each review."""
    with until_signalled(interval) as schedule:
        services.preview(spark, open_topic(spark, topic), output, schedule, show=True)


def serve(
    spark: SparkSession,
    bundle: str,
    topic: str,
    output: str,
    interval: str | None = None,
    verdicts: str | None = None,
) -> DataFrame:
    """Score a topic's messages, log the predictions, and evaluate them against Parquet verdicts if given."""
    model = Bundle.load(spark, bundle, with_clusters=False)
    labels_df = spark.read.parquet(verdicts) if verdicts else None
    with until_signalled(interval) as schedule:
        services.serve(
            spark, open_topic(spark, topic), model, output, schedule, labels_df
        )
    return monitoring.running_metrics(monitoring.read_tally(spark, output))


def collect_and_serve(
    spark: SparkSession,
    bundle: str,
    product_list: str,
    item_store: str,
    topic: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Collect the listed products, publish their pages and reviews, and score the topic's messages."""
    model = Bundle.load(spark, bundle, with_clusters=False)
    products_df = read_product_list(spark, product_list)
    items_df = spark.read.parquet(item_store)
    with until_signalled(interval) as schedule:
        return services.collect_and_serve(
            products_df, items_df, open_topic(spark, topic), model, output, schedule
        )


def merge_verdicts(
    spark: SparkSession,
    topic: str,
    verdicts: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Merge verdicts streamed from a Parquet folder into a table of the topic's reviews."""
    verdict_stream = spark.readStream.schema(VERDICT_SCHEMA).parquet(verdicts)
    with until_signalled(interval) as schedule:
        return services.merge_verdicts(
            open_topic(spark, topic).read(spark), verdict_stream, output, schedule
        )


def _load_stop_words(spark: SparkSession, location: str | None) -> list[str]:
    """Load stop words from a text file, one per line, defaulting to Spark's English list."""
    if location is None:
        return tables.default_stop_words()
    return tables.collect_stop_words(spark.read.text(location).toDF("word"))


def _load_lexicon(spark: SparkSession, location: str | None) -> DataFrame:
    """Load a CSV of ``word`` and ``polarity``, defaulting to the few built-in positive and negative words."""
    if location is None:
        log.warning(
            "No sentiment lexicon was given, so the reasons about sentiment rest on ten words"
        )
        entries = [(w, 1.0) for w in ENGLISH.positive_words] + [
            (w, -1.0) for w in ENGLISH.negative_words
        ]
        return create_small_df(spark, entries, "word string, polarity double")
    return read_csv(spark, location).select("word", col("polarity").cast("double"))
