"""Structured Streaming jobs over the message feed and landed staging files.

Sinks are written from ``foreachBatch`` with the micro-batch id as a
partition column and dynamic partition overwrite: when a batch is replayed
after a failure it replaces its own output, so each message lands once.
Together with the checkpoint this makes restarts add no duplicates.
"""
