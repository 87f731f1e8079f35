"""DataFrame -> DataFrame jobs, one module per telemetry domain."""
