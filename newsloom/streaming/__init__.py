"""Structured Streaming jobs over the landing area and the download logs.

Sinks are idempotent: each micro-batch writes its own ``batch_id=N`` folder
in overwrite mode, so a batch replayed after a restart replaces its own output
instead of adding to it, and the checkpoint records which batches finished.
"""
