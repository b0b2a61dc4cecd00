"""Batch jobs: operators composed with the reads, writes and commits that make them restartable."""
