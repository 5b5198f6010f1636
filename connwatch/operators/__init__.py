"""DataFrame-to-DataFrame operators of the detection jobs.

Every operator takes and returns DataFrames. Those without sorts or limits work
on streaming DataFrames too, so the batch checks and the live jobs share one
implementation.
"""
