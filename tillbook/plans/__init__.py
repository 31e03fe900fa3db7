"""Batch jobs that modify stored data: clean, stage, build, update, validate and publish."""
