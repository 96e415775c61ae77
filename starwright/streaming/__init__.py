"""Structured Streaming jobs that load incoming Parquet files.

Each ``*_writer`` function returns a configured ``DataStreamWriter``: set a trigger and call
``start()``, or pass it to ``arrivals.drain``. Checkpoints are stored alongside the target table, and
every micro-batch is idempotent, so a restart neither loses nor duplicates rows.
"""
