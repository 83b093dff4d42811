"""Test incremental merges of deliveries against a full rebuild."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import cleaning, features
from reelrank.plans.deliveries import RatingStore
from reelrank.plans.preprocess import preprocess_tables, read_processed
from reelrank.plans.refresh import DeliveryStore
from reelrank.settings import Paths
from reelrank.sources import filesystem, schemas
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return RatingStore(spark, str(tmp_path))


def test_out_of_order_and_duplicate_deliveries_match_full_rebuild(odd, store):
    bucket = F.pmod(F.hash("rating", "rated_at"), F.lit(3))
    for bucket_id, label in [
        (2, "late"),
        (0, "early"),
        (0, "early"),
        (1, "last"),
        (0, "resent"),
    ]:
        store.merge(odd.events().filter(bucket == bucket_id), label)
        store.refresh_statistics()

    assert_tables_equal(store.ratings(), cleaning.clean_ratings(odd.events()))
    assert_tables_equal(
        store.statistics(), features.compute_entity_statistics(odd.ratings())
    )


def test_deleted_rating_is_reinserted_only_by_newer_event(spark, store):
    store.merge(
        make_df(spark, schemas.RATINGS, [(1, 1, 0.0, 20), (1, 2, 0.0, 20)]),
        "withdrawals",
    )
    store.merge(
        make_df(spark, schemas.RATINGS, [(1, 1, 5.0, 10), (1, 2, 4.0, 30)]), "ratings"
    )

    assert_rows_equal(store.effect_of_last_delivery(), [(1, 2, 4.0, 30, "inserted")])


def test_rating_update_adds_no_rounding_error_to_statistics(spark, store):
    history = [(1, 1, 3.1, 1), (1, 2, 3.1, 1), (1, 3, 4.7, 1), (2, 3, 1.3, 1)]
    store.merge(make_df(spark, schemas.RATINGS, history), "history")
    store.merge(
        make_df(spark, schemas.RATINGS, [(1, 3, 3.1, 2), (2, 3, 0.0, 2)]), "changes"
    )
    store.refresh_statistics()

    assert collect_sorted_rows(store.statistics().filter("entity = 'user'")) == [
        ("user", 1, 3, 3.1, 0.0)
    ]


def test_processed_tables_match_full_rebuild_after_partial_merge_and_retry(
    spark, odd, settings, tmp_path
):
    raw_tables = odd.raw()
    is_early = F.hash("rating", "rated_at") % 2 == 0
    stale_movies = make_df(spark, schemas.MOVIES, [(1, "Working title", None)] * 3)
    first_delivery = raw_tables | {
        "ratings": raw_tables["ratings"].filter(is_early),
        "movies": stale_movies,
    }
    second_delivery = {
        "ratings": raw_tables["ratings"].filter(~is_early),
        "movies": raw_tables["movies"],
    }
    store = DeliveryStore(spark, Paths.under(str(tmp_path / "refreshed")))
    store.merge(first_delivery, "week-1")
    store.ratings.merge(second_delivery["ratings"], "week-2")
    for _ in range(2):
        store.merge(second_delivery, "week-2")
    tables = store.publish()

    assert tables.keys() == {
        output["output_name"] for output in preprocess_tables(raw_tables, settings)
    }
    for name, table in tables.items():
        assert_tables_equal(table, read_processed(spark, settings.paths, name), name)
    rebuilt_report = filesystem.read_json(spark, settings.paths.quality_report)
    assert filesystem.read_json(spark, store.paths.quality_report) == rebuilt_report
