"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Each ``maintain_*`` function takes streaming DataFrames and a location, and returns a writer for the
caller to set a trigger on and start. Each ``stream_*`` job replays the landing area through one of
them and returns the final table. Conflicts are resolved by load order rather than arrival order, so
late data is never dropped and none of these streams uses a watermark.
"""
