"""Batch jobs and reports. Each takes a SparkSession and the archive directory and returns a DataFrame."""
