"""Structured Streaming jobs over arriving exam deliveries.

Both jobs use ``foreachBatch`` with writes keyed by the micro-batch id: a batch replayed after a
failure overwrites its own output instead of adding to it, and the checkpoint records which
input files were consumed, so a stopped query restarts without losing or re-applying input.
"""
