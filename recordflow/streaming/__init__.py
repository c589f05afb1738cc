"""Incremental jobs on Structured Streaming.

Every sink writes one partition per micro-batch id with dynamic partition overwrite,
so a batch replayed after a failure replaces its own output instead of adding to it;
with the checkpointed offsets and state this gives exactly-once results across stops
and restarts.
"""
