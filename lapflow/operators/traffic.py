"""Traffic analysis: detect cars running close behind one another.

A lap **attacks** the cars that were less than ``max_gap`` metres ahead of it at any sample. A lap is **followed**
if its car is attacked by a lap with the same lap number, regardless of timestamps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, LAP_BOUNDS, LAP_KEY, SAMPLE_KEY
from lapflow.defaults import ATTACK_GAP_M
from lapflow.functions.arrays import array_sorted_distinct
from lapflow.functions.rules import is_close_behind, is_valid
from lapflow.operators.components import connected_components
from lapflow.operators.joins import join_summary
from lapflow.operators.laps import with_entry_details
from lapflow.operators.runs import merge_runs
from lapflow.operators.samples import lap_pieces

RACE_LAP_KEY = ["race_id", "lap_number"]
TARGET_KEY = [*RACE_LAP_KEY, "car_number"]
FOLLOWING_KEY = [*CAR_KEY, "car_ahead"]
FOLLOWING_PAUSE_SECONDS = 10
LAPS_PER_GRID_BLOCK = 32


def close_samples(telemetry: DataFrame, max_gap: float = ATTACK_GAP_M) -> DataFrame:
    """Return samples taken close behind another car, including duplicates. The filter is pushed down to the scan."""
    return telemetry.filter(is_close_behind(max_gap)).select(
        *SAMPLE_KEY, "car_ahead", "gap_ahead"
    )


def attacking_laps(
    laps: DataFrame, telemetry: DataFrame, max_gap: float = ATTACK_GAP_M
) -> DataFrame:
    """Return the attacking laps with their sorted ``cars_ahead``, close sample count and minimum gap."""
    pieces = lap_pieces(
        laps, close_samples(telemetry, max_gap), ("car_ahead", "gap_ahead")
    )
    return pieces.groupBy(*LAP_KEY).agg(
        array_sorted_distinct(
            F.flatten(F.collect_set(array_sorted_distinct(F.col("piece.car_ahead"))))
        ).alias("cars_ahead"),
        F.sum(F.size("piece")).alias("n_close"),
        F.min(F.array_min("piece.gap_ahead")).alias("min_gap"),
    )


def laps_under_attack(
    laps: DataFrame, attacks: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the laps under attack, with their sorted ``attackers`` and whether they are also ``attacking``."""
    attackers = (
        _explode_attacked_cars(attacks)
        .groupBy(*TARGET_KEY)
        .agg(F.sort_array(F.collect_set("attacker")).alias("attackers"))
    )
    return (
        _with_car_number(laps.select(*LAP_KEY), entries)
        .join(attackers, TARGET_KEY)
        .join(attacks.select(*LAP_KEY, "cars_ahead"), LAP_KEY, "left")
        .select(
            *LAP_KEY,
            "car_number",
            "attackers",
            F.col("cars_ahead").isNotNull().alias("attacking"),
        )
    )


def with_defending(
    laps: DataFrame, attacks: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add ``defending`` to laps: 1 if any of ``attacks`` targets the lap's car on the same lap number, else 0."""
    attacked = (
        _explode_attacked_cars(attacks)
        .select(*TARGET_KEY)
        .distinct()
        .withColumn("attacked", F.lit(1))
    )
    return (
        _with_car_number(laps, entries)
        .join(attacked, TARGET_KEY, "left")
        .select(*laps.columns, F.coalesce("attacked", F.lit(0)).alias("defending"))
    )


def lap_context(
    laps: DataFrame,
    attacks: DataFrame,
    entries: DataFrame,
    leaders_defend: bool = False,
) -> DataFrame:
    """Add ``attacking``, ``defending`` and ``clean`` flags (0 or 1) and a ``context`` label to each lap.

    By the warehouse's definition only an attacking lap can also defend, so a followed leader counts as clean.
    Set ``leaders_defend`` to flag every followed lap instead.
    """
    base_laps = laps.drop(*LAP_BOUNDS)
    attackers = attacks.select(
        *LAP_KEY, (F.size("cars_ahead") > 0).cast("int").alias("attacking")
    )
    if leaders_defend:
        flagged = with_defending(
            base_laps.join(attackers, LAP_KEY, "left"), attacks, entries
        )
    else:
        flagged = base_laps.join(
            with_defending(attackers, attacks, entries), LAP_KEY, "left"
        )
    attacking = F.col("attacking") == 1
    defending = F.col("defending") == 1
    context = (
        F.when(attacking & defending, "both")
        .when(attacking, "attacking")
        .when(defending, "defending")
    )
    return flagged.fillna(0, ["attacking", "defending"]).withColumns(
        {
            "clean": (~attacking & ~defending).cast("int"),
            "context": context.otherwise("clean"),
        }
    )


def lap_matrix(raw_laps: DataFrame, attacks: DataFrame) -> DataFrame:
    """Cross join the lap numbers and drivers of each race's valid laps, with ``cars_ahead`` for attacking laps.

    The join is keyed on blocks of lap numbers, so an endurance race is distributed across many tasks.
    """
    valid_laps = raw_laps.filter(is_valid())
    lap_numbers = valid_laps.select(*RACE_LAP_KEY).distinct()
    lap_numbers = lap_numbers.withColumn(
        "block", F.floor(F.col("lap_number") / LAPS_PER_GRID_BLOCK)
    )
    driver_blocks = (
        valid_laps.select(*CAR_KEY)
        .distinct()
        .join(lap_numbers.select("race_id", "block").distinct(), "race_id")
    )
    return (
        lap_numbers.join(driver_blocks, ["race_id", "block"])
        .join(attacks, LAP_KEY, "left")
        .select(*RACE_LAP_KEY, "driver", "cars_ahead")
    )


def find_battles(attacks: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive laps on which a driver attacked the same car."""
    lap = F.col("lap_number")
    intervals = attacks.select(
        *CAR_KEY,
        F.explode("cars_ahead").alias("car_ahead"),
        lap.alias("first"),
        lap.alias("last"),
    )
    return merge_runs(intervals, FOLLOWING_KEY, max_gap=1, totals={}).select(
        *FOLLOWING_KEY,
        F.col("first").alias("first_lap"),
        F.col("last").alias("last_lap"),
        (F.col("last") - F.col("first") + 1).alias("n_laps"),
    )


def find_traffic_trains(
    laps: DataFrame, attacks: DataFrame, entries: DataFrame
) -> DataFrame:
    """Group laps into trains, the connected components of the attack graph, labelled by minimum driver code."""
    car_drivers = _with_car_number(laps.select(*LAP_KEY), entries).dropna(
        subset=["car_number"]
    )
    attackers = _explode_attacked_cars(attacks).withColumnRenamed("attacker", "driver")
    # All drivers and attackers of an attacked car number belong to one train. Linking each of them to the car's
    # minimum driver code connects them without generating every pairwise edge.
    hubs = (
        car_drivers.join(attackers, TARGET_KEY, "left_semi")
        .groupBy(*TARGET_KEY)
        .agg(F.min("driver").alias("b"))
    )
    edges = join_summary(
        car_drivers.unionByName(attackers), hubs, TARGET_KEY
    ).withColumnRenamed("driver", "a")
    members = connected_components(edges, RACE_LAP_KEY).withColumnsRenamed(
        {"node": "driver", "root": "train"}
    )
    sizes = members.groupBy(*RACE_LAP_KEY, "train").agg(
        F.count("*").cast("int").alias("n_cars")
    )
    return join_summary(members, sizes, [*RACE_LAP_KEY, "train"]).select(
        *RACE_LAP_KEY, "driver", "train", "n_cars"
    )


def sessionize_close_samples(
    samples: DataFrame,
    existing_sessions: DataFrame | None = None,
    max_pause_seconds: int = FOLLOWING_PAUSE_SECONDS,
) -> DataFrame:
    """Group deduplicated ``close_samples`` into sessions of close running behind one car.

    ``existing_sessions`` built from other samples are extended, or merged where the new samples bridge them.
    """
    sessions = samples.select(
        *FOLLOWING_KEY,
        F.col("sample_ts").alias("first_ts"),
        F.col("sample_ts").alias("last_ts"),
        F.lit(1).cast("long").alias("n_samples"),
        F.col("gap_ahead").alias("min_gap"),
    )
    columns = sessions.columns
    if existing_sessions is not None:
        sessions = sessions.unionByName(existing_sessions)
    bounds = ("first", "last")
    merged = merge_runs(
        sessions.withColumns({bound: F.unix_micros(f"{bound}_ts") for bound in bounds}),
        FOLLOWING_KEY,
        max_gap=max_pause_seconds * 1_000_000,
        totals={"n_samples": F.sum, "min_gap": F.min},
    )
    return merged.withColumns(
        {f"{bound}_ts": F.timestamp_micros(bound) for bound in bounds}
    ).select(*columns)


def _explode_attacked_cars(attacks: DataFrame) -> DataFrame:
    """Return one row per attacking lap and attacked car number."""
    return attacks.select(
        *RACE_LAP_KEY,
        F.explode("cars_ahead").alias("car_number"),
        F.col("driver").alias("attacker"),
    )


def _with_car_number(laps: DataFrame, entries: DataFrame) -> DataFrame:
    return with_entry_details(laps, entries, ["car_number"])
