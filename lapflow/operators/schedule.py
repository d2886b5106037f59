"""Filters for selecting races from the schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.operators.joins import keep_races
from lapflow.sources.exports import Exports


def championship_races(schedule: DataFrame, season: int | None = None) -> DataFrame:
    """Return the scheduled non-testing events, optionally filtered to one season."""
    races = schedule.filter(~F.col("is_testing"))
    return races if season is None else races.filter(F.col("season") == season)


def loadable_races(schedule: DataFrame, exports: Exports) -> DataFrame:
    """Return the championship races in ``schedule`` that have exported laps."""
    return keep_races(
        championship_races(schedule), exports.laps.select("race_id").distinct()
    )
