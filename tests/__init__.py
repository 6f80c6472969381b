"""Tests for the playlog package."""
