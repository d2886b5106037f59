"""End-to-end jobs: loading and repairing the warehouse, training style models and running studies."""
