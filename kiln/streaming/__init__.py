"""Structured Streaming loads.

Every job reads a landing folder of files as a stream with a declared schema,
keeps its progress in a checkpoint folder and writes a table that a batch
reader (or a further stream) can read.  ``trigger(availableNow=True)`` runs a
job over everything that has landed and stops, which is how a scheduled
incremental load uses a stream; the same code runs continuously with a
processing-time trigger.
"""
