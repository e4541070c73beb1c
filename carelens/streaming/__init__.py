"""Structured Streaming jobs over the encounter export and the change feed.

Every job reads files as they land in a folder with the declared schema,
keeps its progress in a checkpoint folder, and writes its results so that a
replayed micro-batch overwrites what its first attempt wrote.  Stopping a
job at any point and starting it again from the same checkpoint gives the
same final tables as one uninterrupted run.
"""
