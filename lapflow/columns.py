"""Key columns and feature lists shared by all jobs."""

CAR_KEY = ["race_id", "driver"]
LAP_KEY = [*CAR_KEY, "lap_number"]
SAMPLE_KEY = [*CAR_KEY, "sample_ts"]

# The five default features for style models.
STYLE_FEATURES = (
    "full_throttle_pct",
    "zero_throttle_pct",
    "brake_distance",
    "throttle_oscillation",
    "coasting_pct",
)
# All eight features, in the column order of the warehouse's feature table.
ALL_FEATURES = (*STYLE_FEATURES, "brake_changes", "corner_speed_diff", "apex_throttle")

PEDAL_FEATURES = (
    "full_throttle_pct",
    "zero_throttle_pct",
    "coasting_pct",
    "throttle_oscillation",
    "brake_changes",
)
CORNER_FEATURES = ("brake_distance", "corner_speed_diff", "apex_throttle")

LAP_BOUNDS = ("lap_start", "lap_end")
LAP_FLAGS = ("attacking", "defending", "clean")
DRIVER_DETAILS = ("full_name", "team_name", "team_colour")
SECTOR_TIMES = ("sector1_ms", "sector2_ms", "sector3_ms")

# Cluster label for rows not assigned to any cluster.
NOISE_LABEL = -1
