"""Delay models on Spark MLlib."""
