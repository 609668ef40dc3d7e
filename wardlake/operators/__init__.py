"""Batch operators on DataFrames, driven by table specifications."""
