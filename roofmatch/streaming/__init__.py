"""Structured Streaming jobs that incrementally update a ``Store``.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets a trigger
and starts the query. No job sets a watermark, because data can arrive days late and must not be
dropped. State therefore grows with the number of ids seen, so ``session.SETTINGS`` configures the
RocksDB state store.
"""
