"""Outage prediction, anomaly detection, forecasting and clustering."""
