"""Nearest-neighbour search for laps with similar driving features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.columns import ALL_FEATURES
from lapflow.ml.neighbours import PointIndex, TaskSizes, limit_duplicates
from lapflow.runtime import materialize

N_SIMILAR_LAPS = 5
# Shrink the radius: in eight dimensions the search sphere intersects many cells that hold almost none of its volume.
SEARCH_RADIUS_FACTOR = 0.5


def find_similar_laps(
    laps: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    n_similar: int = N_SIMILAR_LAPS,
    radius_factor: float = SEARCH_RADIUS_FACTOR,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return the ``n_similar`` nearest other laps for each lap, ranked by exact distance and then by ID.

    A ``radius_factor`` of 1 gives an exact search. The default misses a few percent of neighbours but scans far
    fewer cells.
    """
    points = materialize(laps.select("lap_id", F.array(*features).alias("position")))
    index = PointIndex.build(limit_duplicates(points, ["lap_id"], n_similar + 1), sizes)
    knn_df = index.nearest(
        points, ["lap_id"], n_similar + 1, carry=["lap_id"], reach=radius_factor
    )
    other_laps = F.slice(
        F.filter("neighbours", lambda neighbour: neighbour.lap_id != F.col("lap_id")),
        1,
        n_similar,
    )
    return knn_df.select(
        "lap_id", F.posexplode(other_laps).alias("place", "other")
    ).selectExpr(
        "lap_id",
        "place + 1 AS neighbour_rank",
        "other.lap_id AS neighbour_lap_id",
        "other.distance",
    )
