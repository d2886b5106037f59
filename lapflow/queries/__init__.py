"""Predefined queries and jobs. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The folder contains the exports (``race_schedule``, ``race_entries``, ``corner_markers``, ``race_laps``,
``telemetry``) and a dump of the warehouse (``stored_races``, ``stored_drivers``, ``stored_laps``,
``stored_features``). It is treated as read-only: jobs write to a new folder under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, written for readability rather than scale.
"""
