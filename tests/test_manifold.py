"""Tests for the data shuffled during each epoch of the manifold layout."""

import numpy as np

from lapflow.ml import manifold
from lapflow.runtime import spool
from tests.building import make_points_df
from tests.plans import get_shuffle_columns


def test_epoch_shuffles_no_pairs_and_layout_is_independent_of_block_size(
    spark, no_broadcast, monkeypatch
):
    points = make_points_df(spark, np.random.default_rng(5).normal(size=(200, 3)))
    params = manifold.LayoutParams(epochs=1)
    single_block_rows = sorted(manifold.with_layout(points, ["id"], params).collect())
    spooled_dfs = []
    monkeypatch.setattr(manifold, "MAX_BLOCK_POINTS", 70)
    monkeypatch.setattr(
        manifold, "spool", lambda df: spooled_dfs.append(df) or spool(df)
    )
    assert (
        sorted(manifold.with_layout(points, ["id"], params).collect())
        == single_block_rows
    )
    shuffle_columns = set().union(*get_shuffle_columns(spooled_dfs[-1]))
    assert "x" in shuffle_columns and not shuffle_columns & {
        "other",
        "others",
        "chance",
        "other_x",
    }
