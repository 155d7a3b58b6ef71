"""Structured Streaming ingest of arriving monthly files."""

from tripyard.streaming.file_ingest import start_csv_ingest, start_parquet_ingest

__all__ = ["start_csv_ingest", "start_parquet_ingest"]
