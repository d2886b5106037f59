"""End-to-end CLI tests, from importing a warehouse dump and loading new exports through to scoring."""

import logging
import re

from lapflow.cli import main
from lapflow.ml.density import DensityParams
from lapflow.ml.style_model import StyleModel
from lapflow.plans.training import training_rows
from lapflow.sources.warehouse import Stored, Warehouse
from tests.building import make_lap, make_race, collect_tuples, write_tables


def test_setup_load_train_and_score(spark, data_root, tmp_path, caplog, capsys):
    input_dir = f"{data_root}/sf0.001"
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    caplog.set_level(logging.INFO, "lapflow")

    assert main(["setup", "--dump", input_dir, *warehouse_args]) == 0
    assert (
        main(["land", "--exports", input_dir, "--output", str(tmp_path / "landed")])
        == 0
    )
    assert (
        main(
            [
                "load",
                "--exports",
                input_dir,
                "--landed",
                str(tmp_path / "landed"),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert not Warehouse(spark, warehouse_args[1]).read("loads").isEmpty()
    assert main(["reconcile", "--exports", input_dir, *warehouse_args]) == 0
    assert re.findall("current|stale|missing|surplus", capsys.readouterr().out) == [
        "current"
    ]

    train_args = [
        "--classifier",
        "knn",
        "--metric",
        "manhattan",
        "--min-cluster-size",
        "5",
    ]
    assert (
        main(
            [
                "train",
                *train_args,
                "--output",
                str(tmp_path / "styles"),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "cluster_assignment.csv" in caplog.text
    model_path = str(tmp_path / "styles" / "model")
    saved_model = StyleModel.load(spark, model_path)
    assert (saved_model.key, saved_model.settings.density) == (
        ["race_id", "driver"],
        DensityParams(5, metric="manhattan"),
    )

    assert (
        main(
            [
                "score",
                "--season",
                "2024",
                "--model",
                model_path,
                "--output",
                str(tmp_path / "scores"),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert (
        "likely_driver" in spark.read.parquet(str(tmp_path / "scores")).first().asDict()
    )


def test_missing_warehouse_and_empty_season_report_errors(spark, tmp_path, caplog):
    assert main(["audit", "--warehouse", str(tmp_path)]) == 1
    assert "there is no warehouse" in caplog.text

    Warehouse(spark, str(tmp_path)).begin().commit()
    assert (
        main(
            [
                "train",
                "--warehouse",
                str(tmp_path),
                "--season",
                "1949",
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "no races of season 1949" in caplog.text


def test_single_race_season_trains_on_laps_unless_averages_requested(spark, tmp_path):
    stored = Stored.parquet(
        spark, write_tables(tmp_path, stored_races=[{"race_id": 1, "season": 2025}])
    )
    assert training_rows(stored, 2025, ["coasting_pct"])[1] == ["lap_id"]
    assert training_rows(stored, 2025, ["coasting_pct"], averages=True)[1] == [
        "race_id",
        "driver",
    ]


def test_sync_reloads_corrected_race_and_compact_changes_bucket_count(
    spark, tmp_path, capsys
):
    warehouse_path = str(tmp_path / "warehouse")
    for name, deleted in (("first", False), ("second", True)):
        laps = [make_lap("A"), make_lap("A", 2, deleted=deleted)]
        exports_dir = write_tables(
            tmp_path / name, race_schedule=[make_race(1)], race_laps=laps
        )
        assert (
            main(
                [
                    "sync",
                    "--exports",
                    exports_dir,
                    "--warehouse",
                    warehouse_path,
                    "--buckets",
                    "2",
                ]
            )
            == 0
        )
        assert re.findall("true|false", capsys.readouterr().out) == [
            str(deleted).lower()
        ]
    assert main(["compact", "--warehouse", warehouse_path, "--buckets", "3"]) == 0
    warehouse = Warehouse(spark, warehouse_path)
    assert (
        collect_tuples(warehouse.read("laps"), "lap_number") == [(1,)]
        and warehouse.snapshot().state["buckets"] == 3
    )
