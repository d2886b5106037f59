"""DataFrame transformations that turn raw laps and telemetry into profiles, audits and reports."""
