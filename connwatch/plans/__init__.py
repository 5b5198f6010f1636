"""Named jobs over a folder of input tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables it
needs from ``folder`` (``train_lines``, ``replay_lines``, ``topic_messages``,
``store_objects``, one Parquet dataset each) and returns its result. Streaming
jobs run their queries to completion over what the tables hold and return the
tables those queries wrote, read back in batch.
"""
