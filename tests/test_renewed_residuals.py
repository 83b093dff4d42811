"""Tests that boosting refreshes residuals instead of reapplying all completed trees on each scan."""

from reelrank.models import boosting


def test_residual_refresh_bounds_pending_trees_without_changing_ensemble(
    spark, monkeypatch
):
    columns = "array(id % 7D, id % 3D) AS features", "sin(id) AS label"
    examples = spark.range(300).selectExpr(*columns)
    bin_edges = [[1.0, 3.0, 5.0], [0.0, 1.0]]
    params = boosting.BoostingParams(12, max_depth=2)
    pending_tree_counts = []
    original_grow = boosting._grow

    def grow_spy(blocks, fits, *args):
        original_grow(blocks, fits, *args)
        pending_tree_counts.append(len(fits[0].trees))

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    [with_refresh] = boosting.fit_boosted_trees(examples, bin_edges, [params], tasks=1)
    assert max(pending_tree_counts) <= 5

    monkeypatch.setattr(boosting, "SCANS_PER_RENEWAL", boosting.SCANS_PER_CHECKPOINT)
    [without_refresh] = boosting.fit_boosted_trees(
        examples, bin_edges, [params], tasks=1
    )
    assert [tree.to_json() for tree in with_refresh] == [
        tree.to_json() for tree in without_refresh
    ]
