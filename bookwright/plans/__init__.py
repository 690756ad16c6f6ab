"""Pipelines composed from operators: the books as lazy DataFrames, and jobs to publish, refresh and validate them."""
