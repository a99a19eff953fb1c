"""Structured Streaming versions of the loads, for files that arrive continuously.

Each job returns a ``DataStreamWriter`` that checkpoints to the warehouse; the caller sets the
trigger and starts the query. Spark may replay a micro-batch after a failure, so every sink is
idempotent. Lines can arrive months late and must still be counted, so there are no watermarks:
state that would grow with the data is kept in tables rather than in the state store.
"""
