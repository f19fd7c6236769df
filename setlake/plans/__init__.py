"""Schedulable jobs: full load, daily load, backfill and publishing."""
