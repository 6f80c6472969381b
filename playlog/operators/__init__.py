"""Reusable DataFrame transformations for jobs, reports and models."""
