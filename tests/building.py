"""Builders for small test tables. All races, drivers and readings are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lapflow.ml.tasks import from_matrix
from lapflow.runtime import materialize
from lapflow.sources.schemas import EXPORT_SCHEMAS, WAREHOUSE_SCHEMAS

SCHEMAS = EXPORT_SCHEMAS | {
    f"stored_{name}": schema for name, schema in WAREHOUSE_SCHEMAS.items()
}
RACE_START = datetime(2025, 5, 4, 14, tzinfo=UTC)


def at(seconds):
    return None if seconds is None else RACE_START + timedelta(seconds=seconds)


def make_race(race_id, **overrides):
    defaults = {
        "series": "Test",
        "season": 2025,
        "round_no": race_id,
        "circuit": "Ring",
        "is_testing": False,
    }
    return {"race_id": race_id, "starts_at": RACE_START, **defaults, **overrides}


def entry(driver, car_number, entry_no, race_id=1, **overrides):
    return {
        "race_id": race_id,
        "entry_no": entry_no,
        "driver": driver,
        "car_number": car_number,
        **overrides,
    }


def make_lap(driver, number=1, start=0, end=100, race_id=1, **overrides):
    """Build a lap row that defaults to a green-flag lap, with ``overrides`` applied."""
    sectors = {"sector1_ms": 30_000, "sector2_ms": 30_000, "sector3_ms": 30_000}
    key = {"race_id": race_id, "driver": driver, "lap_number": number}
    bounds = {"lap_start": at(start), "lap_end": at(end)}
    return {
        **key,
        **bounds,
        **sectors,
        "deleted": False,
        "track_status": "1",
        **overrides,
    }


def sample(driver, seconds, race_id=1, **channels):
    return {
        "race_id": race_id,
        "driver": driver,
        "sample_ts": at(seconds),
        "brake": False,
        **channels,
    }


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder, **tables) -> str:
    """Write all nine tables as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def make_points_df(spark, positions, **columns):
    """Build a DataFrame of points with sequential IDs starting at 0, in random row order."""
    position = from_matrix(np.asarray(positions, float))
    table = pa.table({"id": np.arange(len(position)), "position": position, **columns})
    return materialize(
        spark.createDataFrame(
            table.take(np.random.default_rng(0).permutation(len(table)))
        ).coalesce(2)
    )


def to_sorted_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def collect_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)
