"""Spark jobs that fetch, load and analyse the listening history of many listeners."""
