"""Batch jobs that write data: ingestion, migration, publishing, transfer and maintenance."""
