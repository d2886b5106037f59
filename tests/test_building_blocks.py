"""Tests for connected components, ranking, ID generation, race filtering and runtime helpers."""

import random
from types import SimpleNamespace

import pytest

from lapflow.errors import LapflowError, TableTooLargeError
from lapflow.operators import joins
from lapflow.operators.components import connected_components
from lapflow.operators.ranking import generate_unique_id, rank_within_group
from lapflow.runtime import collect_bounded, get_shared_folder
from tests.building import collect_tuples


@pytest.mark.parametrize(
    "max_edges_in_one_row", [1000, 3], ids=["small graphs", "large graphs"]
)
def test_connected_components_handles_long_chains(spark, max_edges_in_one_row):
    chain = random.Random(1).sample(range(30), 30)
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [
        (0, 50, 51),
        (0, 60, 60),
        (1, 7, 5),
        (1, 5, 7),
    ]
    edges_df = spark.createDataFrame(edges, "graph int, a int, b int")
    components_df = connected_components(edges_df, ["graph"], max_edges_in_one_row)
    expected = {(0, node, 0) for node in chain} | {
        (0, 50, 50),
        (0, 51, 50),
        (1, 5, 5),
        (1, 7, 5),
    }
    assert collect_tuples(components_df, "graph", "node", "root") == sorted(
        expected, key=repr
    )


def test_ranks_continue_across_partitions(spark, many_partitions):
    df = spark.range(300).selectExpr(
        "id", "if(id < 250, 'hot', string(id % 2)) AS team"
    )
    actual = {
        row.id: (row.rank, row.group_size)
        for row in rank_within_group(df, "team", ["id"]).collect()
    }
    assert actual == {
        n: (n, 250) if n < 250 else ((n - 250) // 2, 25) for n in range(300)
    }


def test_generated_ids_are_unique_and_above_lower_bound(spark):
    ids = [
        row[0]
        for row in spark.range(500)
        .select(generate_unique_id(["id"], above=1000, lanes=16))
        .collect()
    ]
    assert len(set(ids)) == 500
    assert min(ids) > 1000


def test_race_filter_falls_back_to_join_above_list_limit(spark, monkeypatch):
    df = spark.range(20).selectExpr("id div 2 AS race_id")
    selected_df = df.filter("race_id < 4")
    assert sorted(joins.races_in(selected_df)) == [0, 1, 2, 3]
    monkeypatch.setattr(joins, "MAX_LISTED_RACES", 3)
    assert collect_tuples(
        joins.keep_races(df, joins.races_in(selected_df)), "*"
    ) == collect_tuples(selected_df, "*")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(TableTooLargeError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LapflowError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
