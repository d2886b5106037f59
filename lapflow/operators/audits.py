"""Data-quality reports on the exports and on the warehouse."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, LAP_KEY
from lapflow.defaults import ATTACK_GAP_M
from lapflow.functions.arrays import bind, count_where, make_struct, expand_struct
from lapflow.functions.numeric import quantile_aggregates
from lapflow.functions.pedals import FULL_THROTTLE, ZERO_THROTTLE
from lapflow.operators.joins import join_summary
from lapflow.operators.samples import (
    SLOT_KEY,
    clean_channels,
    is_during,
    lap_slots,
    pack_samples,
    time_slot,
    wrapped,
)
from lapflow.runtime import materialize
from lapflow.sources.warehouse import Stored

LOADED_LAP_KEY = ["race_id", "driver_id", "lap_number"]
BATCHES_PER_CHUNK = 64
CELLS_PER_TASK = 4_000_000


def profile_columns(
    tables: dict[str, DataFrame], expected_rows: dict[str, int] | None = None
) -> DataFrame:
    """Return the row, null and distinct counts for each column of each table.

    The partition count scales with table size, so per-task memory stays bounded.
    ``expected_rows`` skips the scan that counts each table's rows and does not affect the result.
    """

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        # Unpivoting to one narrow row per cell, with a field per data type, is much cheaper than many distinct aggregates.
        field_by_type = {
            dtype: f"value{i}"
            for i, dtype in enumerate(dict.fromkeys(dtype for _, dtype in table.dtypes))
        }
        n_cells = (expected_rows[name] if expected_rows else table.count()) * len(
            table.columns
        )
        is_null = " AND ".join(f"{field} IS NULL" for field in field_by_type.values())
        stats_exprs = (
            f"""struct('{name}' AS table_name, '{column}' AS column_name,
                       coalesce(sum(count) FILTER (WHERE place = {column_index}), 0) AS n_rows,
                       coalesce(sum(count) FILTER (WHERE place = {column_index} AND {is_null}), 0) AS n_nulls,
                       count_if(place = {column_index} AND NOT ({is_null})) AS n_distinct)"""
            for column_index, column in enumerate(table.columns)
        )
        return (
            _partial_value_counts(table, field_by_type)
            .repartition(
                max(1, ceil(n_cells / CELLS_PER_TASK)), "place", *field_by_type.values()
            )
            .groupBy("place", *field_by_type.values())
            .agg(F.sum("count").alias("count"))
            .selectExpr(f"inline(array({', '.join(stats_exprs)}))")
        )

    return reduce(
        DataFrame.unionByName,
        (profile_table(name, table) for name, table in tables.items()),
    )


def audit_telemetry(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Report duplicates, dropouts, invalid channels, samples in zero or multiple laps, and empty laps per race and driver."""
    slots_df = materialize(_audit_slots(laps, telemetry))
    count_columns = [
        "n_rows",
        "n_samples",
        "n_outside",
        "n_shared",
        "n_no_position",
        "n_bad_throttle",
    ]

    gap_before_slot = F.col("first") - F.lag("last").over(
        Window.partitionBy(*CAR_KEY).orderBy("first")
    )
    car_stats_df = (
        slots_df.withColumn("pause", F.greatest("pause", gap_before_slot))
        .groupBy(*CAR_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.expr("max(pause) div 1000 AS longest_pause_ms"),
        )
    )
    covered_laps_df = slots_df.select(
        *CAR_KEY, F.explode("covered").alias("lap_number"), F.lit(True).alias("covered")
    )
    empty_lap_counts_df = (
        laps.join(covered_laps_df, LAP_KEY, "left")
        .groupBy(*CAR_KEY)
        .agg(F.count_if(F.col("covered").isNull()).alias("n_empty_laps"))
    )
    return (
        car_stats_df.join(empty_lap_counts_df, CAR_KEY, "full")
        .fillna(0, [*count_columns, "n_empty_laps"])
        .select(*CAR_KEY, *count_columns, "n_empty_laps", "longest_pause_ms")
    )


def _audit_slots(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Pre-aggregate the audit counts per car and time slot, so that no task has to sort all of a car's samples."""
    sample = make_struct(
        at=F.col("sample_ts"),
        no_position=F.isnull("x_m") | F.isnull("y_m"),
        bad_throttle=~F.col("throttle")
        .between(ZERO_THROTTLE, FULL_THROTTLE)
        .eqNullSafe(True),
    )
    slots_df = (
        clean_channels(telemetry, ["x_m", "y_m", "throttle"])
        .groupBy(*CAR_KEY, time_slot("sample_ts").alias("slot"))
        .agg(F.count("*").alias("n_rows"), F.collect_set(sample).alias("samples"))
        .select(
            *CAR_KEY,
            "n_rows",
            wrapped(F.col("slot")).alias("slot"),
            count_where(F.col("samples"), lambda sample: sample.no_position).alias(
                "n_no_position"
            ),
            count_where(F.col("samples"), lambda sample: sample.bad_throttle).alias(
                "n_bad_throttle"
            ),
            F.sort_array("samples.at").alias("times"),
        )
    )
    laps_by_slot_df = (
        lap_slots(laps).groupBy(*SLOT_KEY).agg(F.collect_list("lap").alias("laps"))
    )
    times = F.col("times")
    candidate_laps = F.coalesce("laps", F.array())

    def count_lap_mismatches(n_laps: Column) -> Column:
        return make_struct(
            n_outside=count_where(n_laps, lambda n: n == 0),
            n_shared=count_where(n_laps, lambda n: n > 1),
        )

    sample_gaps = F.transform(
        times, lambda time, i: F.unix_micros(time) - F.unix_micros(F.get(times, i - 1))
    )
    covered_laps = F.filter(
        candidate_laps, lambda lap: F.exists(times, lambda time: is_during(time, lap))
    )
    return slots_df.join(laps_by_slot_df, SLOT_KEY, "left").select(
        *slots_df.drop("slot", "times").columns,
        expand_struct(
            bind(
                F.transform(
                    times,
                    lambda time: count_where(
                        candidate_laps, lambda lap: is_during(time, lap)
                    ),
                ),
                count_lap_mismatches,
            )
        ),
        F.size(times).alias("n_samples"),
        F.unix_micros(F.array_min(times)).alias("first"),
        F.unix_micros(F.array_max(times)).alias("last"),
        F.array_max(sample_gaps).alias("pause"),
        covered_laps.lap_number.alias("covered"),
    )


def gap_quantiles(telemetry: DataFrame, max_gap: float = ATTACK_GAP_M) -> DataFrame:
    """Return following-distance quantiles per race, and the number of samples close enough to count as an attack."""
    # Deduplicating per time slot keeps a race's samples together, so each task maintains few quantile sketches.
    slots_df = pack_samples(
        telemetry.dropna(subset=["car_ahead", "gap_ahead"]), ["gap_ahead"]
    )
    return (
        slots_df.select("race_id", F.inline("samples"))
        .groupBy("race_id")
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(F.col("gap_ahead") < max_gap).alias("n_close"),
            *quantile_aggregates("gap_ahead", (5, 50, 95)),
        )
    )


def find_orphan_keys(warehouse: Stored) -> DataFrame:
    """Return one row per foreign key reference missing from its parent table. Null keys are not violations."""
    foreign_keys = {
        "lap_race": (warehouse.laps, "race_id", warehouse.races),
        "lap_driver": (warehouse.laps, "driver_id", warehouse.drivers),
        "feature_lap": (warehouse.features, "lap_id", warehouse.laps),
    }
    violations = (
        child_df.filter(F.col(column).isNotNull())
        .join(parent_df.select(column), column, "left_anti")
        .select(F.lit(rule).alias("rule"), "lap_id", F.col(column).alias("missing_id"))
        for rule, (child_df, column, parent_df) in foreign_keys.items()
    )
    return reduce(DataFrame.unionByName, violations)


def find_duplicate_laps(laps: DataFrame) -> DataFrame:
    """Return stored laps that duplicate the race, driver and lap number of ``kept_lap_id``, the lowest matching ID."""
    duplicate_keys_df = (
        laps.dropna(subset=LOADED_LAP_KEY)
        .groupBy(*LOADED_LAP_KEY)
        .agg(F.min("lap_id").alias("kept_lap_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        join_summary(laps, duplicate_keys_df, LOADED_LAP_KEY)
        .filter(F.col("lap_id") != F.col("kept_lap_id"))
        .select("lap_id", *LOADED_LAP_KEY, "kept_lap_id")
    )


def _partial_value_counts(table: DataFrame, field_by_type: dict[str, str]) -> DataFrame:
    """Count values per column index (``place``) within bounded chunks, storing each value in the field for its type."""
    target_fields = [field_by_type[dtype] for _, dtype in table.dtypes]

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk_batches := list(islice(batches, BATCHES_PER_CHUNK)):
            chunk = pa.Table.from_batches(chunk_batches)
            for column_index, column in enumerate(chunk.columns):
                values, counts = column.value_counts().flatten()
                value_columns = {
                    field: pa.nulls(len(values), dtype)
                    for field, dtype in zip(target_fields, chunk.schema.types)
                }
                value_columns[target_fields[column_index]] = values
                yield pa.record_batch(
                    {
                        "place": pa.repeat(column_index, len(values)),
                        **value_columns,
                        "count": counts,
                    }
                )

    fields_ddl = ", ".join(f"{field} {dtype}" for dtype, field in field_by_type.items())
    return table.mapInArrow(count_values, f"place bigint, {fields_ddl}, count bigint")
