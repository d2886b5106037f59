"""Streaming jobs that compute driver profiles and style scores from warehouse rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, STYLE_FEATURES
from lapflow.ml.style_model import StyleModel
from lapflow.operators.features import car_means
from lapflow.operators.joins import keep_races, races_in
from lapflow.operators.profiles import in_clean_air
from lapflow.runtime import materialize
from lapflow.sources.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from lapflow.sources.tables import Change, TableSpec
from lapflow.sources.warehouse import Stored
from lapflow.streaming.job import RESULT_TABLE, StreamJob


class DriverProfiles(StreamJob):
    """Maintains each driver's race profile from a stream-stream join of laps and features, in any arrival order.

    Races and drivers are looked up in ``stored``.
    """

    tables = {
        RESULT_TABLE: TableSpec(
            build_schema(
                race_id=BIGINT,
                driver=STRING,
                n_laps=BIGINT,
                **dict.fromkeys(STYLE_FEATURES, DOUBLE),
            ),
            CAR_KEY,
            partitioned=True,
        )
    }

    def __init__(self, spark: SparkSession, folder: str, stored: Stored):
        super().__init__(spark, folder)
        self._stored = stored

    def transform(self, laps: DataFrame, features: DataFrame) -> DataFrame:
        clean_air_df = laps.filter(in_clean_air()).select(
            "lap_id", "race_id", "driver_id"
        )
        return clean_air_df.join(
            features.select("lap_id", *STYLE_FEATURES).dropna(), "lap_id"
        )

    def apply(self, batch_df: DataFrame, change: Change) -> None:
        enriched_df = keep_races(batch_df, self._stored.races).join(
            self._stored.drivers, "driver_id"
        )
        new_df = materialize(car_means(enriched_df, STYLE_FEATURES))
        existing_df = change.before.read(RESULT_TABLE, races_in(new_df)).join(
            new_df, CAR_KEY, "left_semi"
        )
        weighted_means = (
            F.expr(f"sum({name} * n_laps) / sum(n_laps) AS {name}")
            for name in STYLE_FEATURES
        )
        change.upsert(
            RESULT_TABLE,
            existing_df.unionByName(new_df)
            .groupBy(*CAR_KEY)
            .agg(*weighted_means, F.sum("n_laps").alias("n_laps")),
        )


class StyleScoring(StreamJob):
    """Scores each incoming feature row and appends its cluster, membership strength and fallback likely driver."""

    tables = {
        RESULT_TABLE: TableSpec(
            build_schema(
                lap_id=BIGINT, cluster=INT, strength=DOUBLE, likely_driver=STRING
            ),
            ["lap_id"],
        )
    }

    def __init__(self, spark: SparkSession, folder: str, model: StyleModel):
        super().__init__(spark, folder)
        self._model = model

    def transform(self, features: DataFrame) -> DataFrame:
        return features.select("lap_id", *self._model.projection.features).dropna()

    def apply(self, batch_df: DataFrame, change: Change) -> None:
        change.append(RESULT_TABLE, self._model.score(batch_df, ["lap_id"]))
