"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- They read only the specified columns, so other columns may have any name.
- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Row-wise operators produce a result for every row, regardless of its id.
- Operators that compare rows require ids. They drop rows with a null id and keep one row per id;
  see `corpus.deduplicate_by_id`.
- Empty input produces an empty result with the usual schema.
- Reused results are materialized in the shared scratch directory, so losing an executor reruns only its tasks.
"""
