"""Batch reports. Each takes its inputs as DataFrames and returns a DataFrame."""
