"""Queries for raw file ingestion, cleaning and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cleaning, quality, splits
from reelrank.operators.joins import union_all
from reelrank.plans import preprocess, validate
from reelrank.plans.deliveries import RatingStore
from reelrank.plans.refresh import DeliveryStore
from reelrank.queries.inputs import LINE_TABLES, Inputs, create_sink, create_workspace
from reelrank.session import run_concurrently
from reelrank.sources import delimited
from reelrank.sources.tables import from_records, overwrite_table, source_path
from reelrank.streaming.ratings import keep_latest_ratings


def read_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the delivered rating files into typed rows, dropping malformed lines."""
    return _read_delivered_table(spark, sf_dir, "ratings")


def read_movie_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the delivered Latin-1 movie files into typed rows, preserving non-ASCII text."""
    return _read_delivered_table(spark, sf_dir, "movies")


def read_user_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the delivered user files into typed rows, dropping malformed lines."""
    return _read_delivered_table(spark, sf_dir, "users")


def _read_delivered_table(
    spark: SparkSession, sf_dir: str, table_name: str
) -> DataFrame:
    paths = create_workspace(spark, "delivery").paths
    Inputs(spark, sf_dir).deliver(paths, table_name)
    return preprocess.read_raw(spark, paths, table_name)


def quarantine_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed lines with their rejection reason so the delivery can be repaired."""
    inputs = Inputs(spark, sf_dir)
    parse_counts_df = union_all(
        delimited.count_parse_results(
            delimited.parse_lines(inputs.table(LINE_TABLES[name]), schema), name
        )
        for name, schema in delimited.FILE_SCHEMAS.items()
    )
    paths = create_workspace(spark, "quarantine").paths
    return overwrite_table(
        delimited.filter_malformed_lines(parse_counts_df), paths.quarantine
    )


def clean_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the latest rating per user and movie, drop it if invalid, and add date columns."""
    return cleaning.clean_ratings(Inputs(spark, sf_dir).events())


def clean_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate movies and derive the release year, clean title and genre array."""
    return Inputs(spark, sf_dir).movies()


def clean_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate users and replace invalid demographics with defaults."""
    return Inputs(spark, sf_dir).users()


def sample_ratings(
    spark: SparkSession, sf_dir: str, fraction: float = 0.05
) -> DataFrame:
    """Return a deterministic sample of the cleaned ratings for quick experiments."""
    return splits.sample_ratings(Inputs(spark, sf_dir).ratings(), fraction)


def data_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many rows cleaning drops from each raw table, and save the report as JSON."""
    raw_tables = Inputs(spark, sf_dir).raw()
    cleaned_tables = {
        name: clean(raw_tables[name]) for name, clean in preprocess.CLEANERS.items()
    }
    paths = create_workspace(spark, "quality").paths
    report = preprocess.write_quality_report(
        spark, paths, quality.row_counts(raw_tables), quality.row_counts(cleaned_tables)
    )
    return from_records(
        spark,
        ({"table_name": name} | entry for name, entry in report.items()),
        "table_name string, raw_rows bigint, cleaned_rows bigint, dropped_rows bigint, "
        "dropped_ratio double",
    )


def rating_drop_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count raw ratings by drop reason, to help diagnose a failed quality gate."""
    return quality.drop_reasons(Inputs(spark, sf_dir).events())


def preprocess_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the eight processed tables from the delivered files and return a summary of each."""
    settings = create_workspace(spark, "preprocess")
    Inputs(spark, sf_dir).deliver(settings.paths)
    summary = preprocess.preprocess_files(spark, settings)
    return from_records(spark, summary, preprocess.SUMMARY_SCHEMA)


def validate_processed_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pre-training quality checks on both the stored cleaned ratings and the raw ratings."""
    raw_tables = Inputs(spark, sf_dir).raw()
    settings = create_workspace(spark, "gate")
    cleaned_tables = {
        name: clean(raw_tables[name]) for name, clean in preprocess.CLEANERS.items()
    }
    cleaned_tables["ratings"] = overwrite_table(
        cleaned_tables["ratings"], settings.paths.processed_table("ratings")
    )
    preprocess.write_quality_report(
        spark,
        settings.paths,
        quality.row_counts(raw_tables),
        quality.row_counts(cleaned_tables),
    )
    max_dropped_ratio = settings.training.max_dropped_ratio
    checks_by_dataset = {
        "cleaned": validate.check_processed(spark, settings),
        "uncleaned": validate.check_dataset(
            spark, source_path(sf_dir, "raw_ratings"), None, max_dropped_ratio
        ),
    }
    return from_records(
        spark,
        (
            check._asdict()
            | {"dataset": dataset, "gate_passed": not validate.failures(checks)}
            for dataset, checks in checks_by_dataset.items()
            for check in checks
        ),
        "dataset string, check_name string, observed double, passed boolean, gate_passed boolean",
    )


def merge_rating_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the delivered ratings into the store and return the change type per user-movie pair."""
    store, delivered_df = _prepare_store_and_delivery(spark, sf_dir)
    store.merge(delivered_df, "delivery")
    return store.effect_of_last_delivery()


def refresh_rating_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the stored user and movie statistics from the delivery's changes."""
    store, delivered_df = _prepare_store_and_delivery(spark, sf_dir)
    store.refresh_statistics()
    join_keys = ["entity", "entity_id"]
    previous_counts_df = store.statistics().select(
        *join_keys, F.col("rating_count").alias("previous_count")
    )
    store.merge(delivered_df, "delivery")
    store.refresh_statistics()
    return (
        store.statistics()
        .join(previous_counts_df, join_keys, "left")
        .fillna(0, ["previous_count"])
    )


def _prepare_store_and_delivery(
    spark: SparkSession, sf_dir: str
) -> tuple[RatingStore, DataFrame]:
    """Return a store seeded with the raw ratings, and the delivered ratings not yet merged."""
    store = RatingStore(spark, create_workspace(spark, "store").paths.store)
    _, delivered_df = run_concurrently(
        spark,
        lambda: store.merge(Inputs(spark, sf_dir).events(), "history"),
        lambda: read_rating_files(spark, sf_dir),
    )
    return store, delivered_df


def refresh_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the delivery to all processed tables and return the refreshed interactions table."""
    inputs = Inputs(spark, sf_dir)
    paths = create_workspace(spark, "refresh").paths
    store = DeliveryStore(spark, paths)
    run_concurrently(
        spark,
        lambda: store.merge(inputs.raw(), "history"),
        lambda: inputs.deliver(paths),
    )
    store.publish()
    store.merge(
        {name: preprocess.read_raw(spark, paths, name) for name in LINE_TABLES},
        "delivery",
    )
    return store.publish()["interactions"]


def stream_latest_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the current ratings table from the rating event stream and return it."""
    events_df = Inputs(spark, sf_dir).stream("raw_ratings")
    return keep_latest_ratings(
        events_df, create_sink(spark, "latest-ratings")
    ).when_caught_up()
