"""Readers that turn tables and landed downloads into typed DataFrames."""
