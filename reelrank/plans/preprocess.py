"""From a delivery of raw files to the eight processed tables and their quality report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cleaning, features, quality, splits
from reelrank.operators.joins import union_all
from reelrank.session import map_concurrently
from reelrank.settings import Paths, Settings
from reelrank.sources import delimited, filesystem
from reelrank.sources.scratch import materialize, release
from reelrank.sources.tables import overwrite_table

SUMMARY_SCHEMA = (
    "output_name string, written_rows bigint, malformed_lines bigint, raw_rows bigint, "
    "dropped_rows bigint, dropped_ratio double"
)
CLEANERS = {
    "ratings": cleaning.clean_ratings,
    "movies": cleaning.clean_movies,
    "users": cleaning.clean_users,
}


def read_raw(spark: SparkSession, paths: Paths, name: str) -> DataFrame:
    """The well-formed rows of the delivered ratings, movies or users, not cleaned."""
    return delimited.read_rows(
        spark, paths.raw_file(name), delimited.FILE_SCHEMAS[name]
    )


def read_processed(spark: SparkSession, paths: Paths, name: str) -> DataFrame:
    """One of the tables that preprocessing wrote."""
    path = paths.processed_table(name)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(
            f"There is no table at {path}; preprocess a delivery first."
        )
    return spark.read.parquet(path)


def preprocess_files(spark: SparkSession, settings: Settings) -> list[dict]:
    """Process the three raw files, setting malformed lines aside, and summarise each output.

    Nothing is written unless all three files are there.
    """
    paths = settings.paths
    files = {
        name: delimited.read_lines(spark, paths.raw_file(name)) for name in CLEANERS
    }

    def parse_once(name: str) -> DataFrame:
        rows = delimited.parse_lines(files[name], delimited.FILE_SCHEMAS[name])
        return materialize(
            rows.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
        )

    parsed = dict(zip(files, map_concurrently(spark, parse_once, files)))
    tally = materialize(
        union_all(
            delimited.count_parse_results(lines, name) for name, lines in parsed.items()
        )
    )
    overwrite_table(delimited.filter_malformed_lines(tally), paths.quarantine)
    totals = (
        tally.groupBy("file_name", F.isnull("reason"))
        .agg(F.sum("occurrences"))
        .collect()
    )
    lines = {(name, is_well_formed): count for name, is_well_formed, count in totals}

    summary = preprocess_tables(
        {name: delimited.filter_valid_rows(rows) for name, rows in parsed.items()},
        settings,
        raw_rows={name: lines.get((name, True), 0) for name in parsed},
    )
    for output in summary:
        if output["output_name"] in parsed:
            output["malformed_lines"] = lines.get((output["output_name"], False), 0)
    release(tally, *parsed.values())
    return summary


def preprocess_tables(
    raw: Mapping[str, DataFrame],
    settings: Settings,
    raw_rows: Mapping[str, int] | None = None,
) -> list[dict]:
    """Clean typed ratings, movies and users, derive the other tables, and summarise each output.

    Every step reads what the one before has written, so the raw ratings are cleaned only once.
    The report ignores sampling, so that a sampled run passes or fails the gate like a full one.
    """
    spark = raw["ratings"].sparkSession
    paths = settings.paths
    stored: dict[str, DataFrame] = {}

    def write(**tables: DataFrame) -> None:
        def write_one(name: str) -> DataFrame:
            return overwrite_table(tables[name], paths.processed_table(name))

        stored.update(zip(tables, map_concurrently(spark, write_one, tables)))

    cleaned = {name: clean(raw[name]) for name, clean in CLEANERS.items()}
    fraction = settings.training.sample_fraction
    sample = splits.sample_ratings(cleaned["ratings"], fraction, settings.seed)
    write(ratings=sample, movies=cleaned["movies"], users=cleaned["users"])
    write(
        user_features=features.compute_user_statistics(stored["ratings"]),
        movie_features=features.compute_movie_statistics(stored["ratings"]),
        genre_counts=features.count_genres(stored["movies"]),
        rating_distribution=features.compute_rating_distribution(stored["ratings"]),
    )
    parts = ("ratings", "users", "movies", "user_features", "movie_features")
    write(interactions=features.build_interactions(*(stored[name] for name in parts)))

    written = quality.row_counts(stored)
    kept = quality.row_counts(cleaned) if splits.is_sampling(fraction) else written
    report = write_quality_report(
        spark, paths, raw_rows or quality.row_counts(raw), kept
    )
    return [
        {"output_name": name, "written_rows": rows} | report.get(name, {})
        for name, rows in written.items()
    ]


def write_quality_report(
    spark: SparkSession,
    paths: Paths,
    raw_rows: Mapping[str, int],
    cleaned_rows: Mapping[str, int],
) -> dict[str, dict]:
    """Store and return how many rows cleaning dropped from each raw table."""
    report = {
        name: quality.drop_counts(raw_rows[name], cleaned_rows[name])
        for name in raw_rows
    }
    filesystem.write_json(spark, paths.quality_report, report)
    return report
