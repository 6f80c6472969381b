"""Streaming jobs. None uses a watermark, so late data is never dropped, and batch replays are idempotent.

Each ``start_*`` function returns the running query. By default, it processes all available data and stops,
resuming from its checkpoint on restart. If ``every`` is set, it keeps running at that trigger interval.
"""
