"""Tests that column profiling returns exact counts while keeping task size bounded."""

import re

from lapflow.operators import audits
from tests.building import collect_tuples
from tests.plans import get_plan_text


def test_partition_count_scales_with_table_size_and_counts_stay_exact(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(audits, "CELLS_PER_TASK", 300)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    columns = (
        "id",
        "array(0D, -0D, double('NaN'), NULL)[id % 4] AS gap",
        "array('', 'a', NULL, 'A')[id % 4] AS code",
    )
    for n_rows in (300, 1100):
        profile_df = audits.profile_columns(
            {"table": spark.range(n_rows, numPartitions=2).selectExpr(*columns)}
        )
        assert re.search(
            rf"hashpartitioning\(place#.*, {n_rows // 100}\)", get_plan_text(profile_df)
        )
        assert collect_tuples(
            profile_df, "column_name", "n_rows", "n_nulls", "n_distinct"
        ) == [
            ("code", n_rows, n_rows // 4, 3),
            ("gap", n_rows, n_rows // 4, 2),
            ("id", n_rows, 0, n_rows),
        ]
