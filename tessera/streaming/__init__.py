"""Structured Streaming pipelines built on ``foreachBatch``.

Each micro-batch is processed with the same DataFrame operators as the batch
jobs. Outputs are written into a ``micro_batch=<id>`` folder with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
earlier output instead of adding to it. Progress (offset ranges) is written
only after the batch's results. A fresh checkpoint restarts batch ids at 0, so
each checkpoint gets its own output folders.
"""
