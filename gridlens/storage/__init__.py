"""Parquet storage: the observation store, job outputs and scratch space."""
