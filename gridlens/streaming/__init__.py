"""Structured Streaming jobs for incoming observations, downloads and telemetry."""
