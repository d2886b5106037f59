"""Schema definitions for the timing feed's exports and the warehouse tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lapflow.columns import ALL_FEATURES, DRIVER_DETAILS, SECTOR_TIMES
from lapflow.errors import SchemaError

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

SPEED_TRAP_COLUMNS = ("speed_i1", "speed_i2", "speed_fl", "speed_st")
SECTOR_TIMESTAMP_COLUMNS = ("sector1_at", "sector2_at", "sector3_at")
# Columns that an export may omit, because no job reads them.
OPTIONAL_COLUMNS = (*SPEED_TRAP_COLUMNS, *SECTOR_TIMESTAMP_COLUMNS, "z", "car_status")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EXPORT_SCHEMAS = {
    "race_schedule": build_schema(
        race_id=BIGINT,
        series=STRING,
        season=INT,
        round_no=INT,
        circuit=STRING,
        event_name=STRING,
        starts_at=TIMESTAMP,
        is_testing=BOOLEAN,
    ),
    "race_entries": build_schema(
        race_id=BIGINT,
        entry_no=INT,
        driver=STRING,
        car_number=STRING,
        **dict.fromkeys(DRIVER_DETAILS, STRING),
    ),
    "corner_markers": build_schema(race_id=BIGINT, corner_no=INT, x=DOUBLE, y=DOUBLE),
    "race_laps": build_schema(
        race_id=BIGINT,
        driver=STRING,
        lap_number=INT,
        lap_start=TIMESTAMP,
        lap_end=TIMESTAMP,
        **dict.fromkeys(SECTOR_TIMES, BIGINT),
        deleted=BOOLEAN,
        track_status=STRING,
        **dict.fromkeys(SPEED_TRAP_COLUMNS, DOUBLE),
        **dict.fromkeys(SECTOR_TIMESTAMP_COLUMNS, TIMESTAMP),
    ),
    "telemetry": build_schema(
        race_id=BIGINT,
        driver=STRING,
        sample_ts=TIMESTAMP,
        x=DOUBLE,
        y=DOUBLE,
        z=DOUBLE,
        speed=DOUBLE,
        throttle=DOUBLE,
        brake=BOOLEAN,
        car_ahead=STRING,
        gap_ahead=DOUBLE,
        car_status=STRING,
    ),
}
# The exports that together make up one race session.
SESSION_TABLES = ("race_entries", "corner_markers", "race_laps", "telemetry")

# The first column of each warehouse table is its primary key.
WAREHOUSE_SCHEMAS = {
    "races": build_schema(race_id=BIGINT, season=INT, circuit=STRING),
    "drivers": build_schema(
        driver_id=BIGINT, driver=STRING, **dict.fromkeys(DRIVER_DETAILS, STRING)
    ),
    "laps": build_schema(
        lap_id=BIGINT,
        race_id=BIGINT,
        driver_id=BIGINT,
        lap_number=INT,
        attacking=INT,
        defending=INT,
        clean=INT,
    ),
    "features": build_schema(lap_id=BIGINT, **dict.fromkeys(ALL_FEATURES, DOUBLE)),
}


def require_columns(
    actual: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaError`` listing the required columns missing from ``actual``, ignoring ``OPTIONAL_COLUMNS``."""
    missing = sorted(set(required) - set(actual) - set(OPTIONAL_COLUMNS))
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")
