"""Energy analytics on Apache Spark: feeds, an observation store, indicators and outage models."""

__version__ = "0.1.0"
