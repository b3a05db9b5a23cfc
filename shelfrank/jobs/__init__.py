"""Batch jobs that read DataFrames or an input directory and write their results to an output directory."""
