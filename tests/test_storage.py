"""Tests for keyed tables, intermediate tables and JSON files."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelrank.sources import filesystem, keyed, scratch
from tests.support import assert_rows_equal, configured, make_df, physical_plan

SCHEMA = "id int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return keyed.KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])


def test_upserts_replace_and_delete_rows(spark, table):
    assert table.read().isEmpty()
    table.replace(make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), "first")
    table.upsert(
        make_df(spark, SCHEMA, [(1, None), (2, None), (4, "d")]),
        "two",
        F.isnull("value"),
    )
    table.upsert(make_df(spark, SCHEMA, [(2, "back"), (4, None)]), "third")

    assert_rows_equal(table.read(), [(2, "back"), (3, "c"), (4, None)])


def test_open_requires_only_the_table_path(spark, table):
    with pytest.raises(FileNotFoundError):
        keyed.KeyedTable.open(spark, table.path)
    for value in ("old", "new"):
        table.upsert(make_df(spark, SCHEMA, [(1, value)]), value)

    assert_rows_equal(keyed.KeyedTable.open(spark, table.path).read(), [(1, "new")])


def test_small_key_lookup_is_pushed_down_to_every_scan(spark, table):
    table.replace(
        make_df(spark, SCHEMA, [(key, "old") for key in range(1_000)]), "first"
    )
    table.upsert(make_df(spark, SCHEMA, [(7, "new"), (8, "new")]), "second")
    matched_df = table.read_for(make_df(spark, "id int", [(7,), (500,)]))

    scans = physical_plan(matched_df).split("FileScan")[1:]
    assert scans and all(
        "In(id" in scan.partition("PushedFilters")[2][:80] for scan in scans
    )
    assert_rows_equal(matched_df, [(7, "new"), (500, "old")])
    assert table.read_for(table.read()).count() == 1_000


def test_upsert_is_idempotent_per_label(spark, table):
    assert table.upsert(make_df(spark, SCHEMA, [(1, "a")]), "week-1")
    assert not table.upsert(make_df(spark, SCHEMA, [(1, "again")]), "week-1")

    assert_rows_equal(table.read(), [(1, "a")])


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.upsert(make_df(spark, SCHEMA, []), "../elsewhere")


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, "a")]), "first")
    table.upsert(make_df(spark, SCHEMA, [(1, "half")]), "second")
    next(Path(table.path).glob("*second/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [(1, "a")])

    table.upsert(make_df(spark, SCHEMA, [(1, "whole")]), "second")
    assert_rows_equal(table.read(), [(1, "whole")])


def test_compaction_preserves_rows_and_labels(spark, table):
    labels = [f"write-{i}" for i in range(keyed.MIN_CHANGES_TO_COMPACT)]
    for i, label in enumerate(labels):
        table.upsert(make_df(spark, SCHEMA, [(i % 2, label)]), label)
        table.compact_if_due()

    assert all(keyed.COMPACTION in path for path in table.read().inputFiles())
    assert_rows_equal(table.read(), enumerate(labels[-2:]))
    assert table.labels() == labels


def test_intermediates_are_stored_in_checkpoint_dir_until_released(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with configured(spark, allow_core_confs | {"spark.checkpoint.dir": str(tmp_path)}):
        retained_df = scratch.materialize(spark.range(3))
        with scratch.releasing_intermediates():
            scoped_file = Path(
                urlparse(scratch.materialize(retained_df).inputFiles()[0]).path
            )
            assert scoped_file.is_relative_to(tmp_path)

    assert not scoped_file.exists()
    assert retained_df.count() == 3


def test_release_ignores_non_scratch_tables(odd):
    events = odd.events()
    scratch.release(events)

    assert not events.isEmpty()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    filesystem.write_json(spark, str(tmp_path / "whole.json"), {"title": "Amélie"})
    (tmp_path / "half.json").write_text('{"title": "Am')

    assert filesystem.read_json(spark, str(tmp_path / "whole.json")) == {
        "title": "Amélie"
    }
    assert filesystem.read_json(spark, str(tmp_path / "half.json")) is None
    assert filesystem.read_json(spark, str(tmp_path / "none.json")) is None
