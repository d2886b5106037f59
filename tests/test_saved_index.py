"""A saved model includes its neighbour index, and scoring reads only the cell partitions it needs."""

import shutil

import numpy as np
import pytest

from lapflow.ml.neighbours import PointIndex, TaskSizes
from lapflow.ml.style_model import StyleModel, StyleSettings
from tests.brute_force import distance_matrix
from tests.building import to_sorted_pandas, make_points_df, collect_tuples

NEW = np.array([[-1.5, -1.4], [-1.4, -1.6], [1.2, 0.3]])


def make_features_df(spark, values):
    df = make_points_df(spark, values, driver=(np.arange(len(values)) % 5).astype(str))
    return df.selectExpr("id", "driver", "position[0] AS a", "position[1] AS b")


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    settings = StyleSettings(
        ["a", "b"], components=2, sizes=TaskSizes(points_per_cell=100)
    )
    model = StyleModel.fit(
        make_features_df(spark, np.random.default_rng(0).normal(size=(1600, 2))),
        ["id"],
        settings,
    )
    model_dir = tmp_path_factory.mktemp("model")
    model.save(str(model_dir), with_training_rows=False)
    return model, model_dir


def test_loaded_model_prunes_partitions_and_does_not_rebuild_index(
    spark, saved, tmp_path, monkeypatch
):
    model = saved[0]
    test_df = make_features_df(spark, NEW)
    model_dir = shutil.copytree(saved[1], tmp_path / "model")
    expected = collect_tuples(model.score(test_df, ["id"]), "*")
    positions = np.stack(
        to_sorted_pandas(model.projection.place(test_df), "id").position
    )
    radii = (
        to_sorted_pandas(model.precedents(test_df, ["id"]), "id")
        .groupby("id")
        .distance.max()
        .to_numpy()
    )
    required_partitions = {
        f"cell={cell}" for cell in model.index.tree.within(positions, radii)[1]
    }
    assert (
        len(list(model_dir.glob("*/index/points/cell=*"))) == 16
        and len(required_partitions) <= 5
    )
    # Corrupt all other Parquet files so that any job that reads them fails.
    for file in model_dir.rglob("*.parquet"):
        if file.parent.name not in required_partitions:
            file.write_bytes(b"unreadable")
    monkeypatch.delattr(PointIndex, "lay_out")
    assert (
        collect_tuples(
            StyleModel.load(spark, str(model_dir)).score(test_df, ["id"]), "*"
        )
        == expected
    )


def test_precedents_returns_nearest_training_rows_with_clusters(spark, saved):
    model = StyleModel.load(spark, str(saved[1]))
    test_df = make_features_df(spark, NEW)
    anchors = to_sorted_pandas(model.anchors, "id")
    actual = to_sorted_pandas(model.precedents(test_df, ["id"]), "id", "neighbour_rank")
    distances = distance_matrix(
        np.stack(to_sorted_pandas(model.projection.place(test_df), "id").position),
        np.stack(anchors.position),
    )
    nearest_ids = distances.argsort(axis=1)[:, :4].ravel()
    assert actual.neighbour_id.tolist() == nearest_ids.tolist()
    assert actual.neighbour_cluster.tolist() == anchors.cluster[nearest_ids].tolist()
    np.testing.assert_allclose(actual.distance, np.sort(distances)[:, :4].ravel())
    assert model.settings.sizes == TaskSizes(points_per_cell=100)
