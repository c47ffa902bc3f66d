"""Batch jobs: the daily run, publishing, late-arriving data, backfills and file loads."""
