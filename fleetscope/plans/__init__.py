"""Pipelines composed from operators: stored cleaning, reports, ingestion."""
