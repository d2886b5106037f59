"""Race telemetry and driving-style analytics on Apache Spark."""

__version__ = "0.1.0"
