"""Batch jobs: each one reads its inputs and writes its targets."""
