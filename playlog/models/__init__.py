"""Models trained on plays and artist lookups."""
