"""Whole runs: ingestion, the portfolio workflow and the batch jobs."""
