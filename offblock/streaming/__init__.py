"""Tables updated incrementally from streams of export files, flights and revisions.

Flights can arrive months late and must still be counted, so no watermark could ever evict Spark's
operator state. State lives in a stored table instead, and executors hold none between micro-batches.
Each batch is reduced to additive partial aggregates and appended, so its cost depends on the batch size
rather than the table size. A job's `read_` function merges the table's few sets of partial aggregates.
"""
