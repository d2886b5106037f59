"""Predicates for lap validity, track status and proximity to the car ahead."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapflow.columns import SECTOR_TIMES
from lapflow.defaults import ATTACK_GAP_M, CAUTION_CODES


def has_valid_sector_times() -> Column:
    """True if all three sector times are non-null and positive."""
    return reduce(and_, (F.col(sector) > 0 for sector in SECTOR_TIMES))


def is_valid() -> Column:
    """True if the lap has valid sector times and ``deleted`` is false (not null)."""
    return has_valid_sector_times() & ~F.col("deleted")


def has_track_status(code: str) -> Column:
    """True if the given track status occurred at any point in the lap. Never null."""
    return F.coalesce("track_status", F.lit("")).contains(code)


def is_green_flag_lap(caution_codes: Iterable[str] = CAUTION_CODES.values()) -> Column:
    """True if the lap is valid and its track status contains none of the caution codes."""
    return reduce(and_, (~has_track_status(code) for code in caution_codes), is_valid())


def is_close_behind(max_gap: float = ATTACK_GAP_M) -> Column:
    """True if the gap to the car ahead is below ``max_gap``.

    A NaN gap fails the comparison, so the predicate can be pushed down to the scan.
    """
    return (F.col("gap_ahead") < max_gap) & F.col("car_ahead").isNotNull()
