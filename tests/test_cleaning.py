"""Test the cleaning operators against hand-computed results."""

from datetime import datetime
from math import nan

from reelrank.operators import cleaning
from reelrank.sources import schemas
from tests.support import assert_rows_equal, assert_tables_equal, make_df


def test_latest_event_takes_precedence_even_if_invalid(spark):
    histories = {
        "re-rated": [(5.0, 10), (2.0, 20)],
        "two in one second": [(3.0, 10), (4.0, 10), (None, 10)],
        "undated event": [(1.0, None), (3.5, 10)],
        "withdrawn": [(5.0, 10), (0.0, 20)],
        "outranked by NaN": [(5.0, 10), (nan, 10)],
        "no positive time": [(5.0, 0), (4.0, -1)],
    }
    rows = [
        (1, movie, *event)
        for movie, events in enumerate(histories.values())
        for event in events
    ]

    assert_rows_equal(
        cleaning.get_current_ratings(make_df(spark, schemas.RATINGS, rows)),
        [(1, 0, 2.0, 20), (1, 1, 4.0, 10), (1, 2, 3.5, 10)],
    )


def test_calendar_fields_are_utc_and_null_for_millisecond_timestamps(spark):
    rows = [(1, 1, 4.0, 1_704_067_199), (1, 2, 4.0, 1_704_067_199_000)]

    assert_rows_equal(
        cleaning.clean_ratings(make_df(spark, schemas.RATINGS, rows)),
        [
            (*rows[0], datetime(2023, 12, 31, 23, 59, 59), 2023, 12),
            (*rows[1], None, None, None),
        ],
    )


def test_cleaning_is_idempotent_and_independent_of_partitioning_and_duplicates(odd):
    cleaned = cleaning.clean_ratings(odd.events())
    duplicated = odd.events().union(odd.events()).repartition(7)

    assert_tables_equal(cleaning.clean_ratings(duplicated), cleaned)
    assert_tables_equal(cleaning.clean_ratings(cleaned), cleaned)


def test_release_year_is_parsed_only_from_end_of_title(spark):
    rows = [
        (1, " Heat (1970)  (1995)", "Crime||Crime"),
        (2, "Heat (1995) ", "(no genres listed)"),
        (3, None, "Drama"),
        (4, "B", "Drama"),
        (4, "A", None),
    ]
    movies = cleaning.clean_movies(make_df(spark, schemas.MOVIES, rows))

    assert_rows_equal(
        movies.select("movie_id", "release_year", "clean_title", "genre_array"),
        [
            (1, 1995, "Heat (1970)", ["Crime", "", "Crime"]),
            (2, None, "Heat (1995)", []),
            (4, None, "A", None),
        ],
    )


def test_invalid_demographics_are_replaced_with_defaults(spark):
    # The profiles and postal codes are synthetic test data.
    rows = [
        (1, "F", 120, 4, "01234-5678"),
        (1, None, 30, 1, "99999"),
        (2, "m", 121, None, "1234"),
    ]

    assert_rows_equal(
        cleaning.clean_users(make_df(spark, schemas.USERS, rows)),
        [(1, "F", 120, 4, "01234"), (2, "unknown", 0, 0, "unknown")],
    )
