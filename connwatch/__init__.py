"""connwatch: network connection scoring on Spark.

Train a random-forest detector on labelled connection records, replay capture
files as topic messages, score the topic as a Structured Streaming job, keep
prediction and quarantine tables, and report on them, all as DataFrame and
MLlib operators that run the same on a laptop and on a cluster.
"""

__all__ = ["schemas"]
