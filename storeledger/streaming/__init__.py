"""Structured Streaming versions of the ingest, change merge and reports.

Each stream reads new files of a table from a landing folder in arrival
order, keeps its progress (and any aggregation state) in a checkpoint under
the session's shared checkpoint folder, and writes a result table. Every job
here runs with ``availableNow``: it processes what has arrived, in as many
micro-batches as the source offers, and stops; started again later it
resumes from the checkpoint. The same code runs continuously with a
processing-time trigger.
"""
