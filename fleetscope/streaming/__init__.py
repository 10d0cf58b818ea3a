"""Structured Streaming versions of the cleaning, reports and ingestion.

Every query keeps its progress in a checkpoint folder; outputs are either the
exactly-once Parquet file sink or per-micro-batch folders committed by an
atomic marker, so a restarted query neither loses nor repeats output.
"""
