"""Test that joining movie metadata does not shuffle the recommendation lists."""

from reelrank.operators.features import with_metadata
from tests.support import configured, physical_plan
from tests.traffic import NO_AUTO_BROADCAST_CONF


def test_with_metadata_broadcasts_small_catalogue(spark, odd):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        plan = physical_plan(with_metadata(odd.table("stored_lists"), odd.movies()))

    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
