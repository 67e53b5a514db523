"""Structured Streaming jobs over landed files.

Each job reads a folder of landed Parquet files as a file stream with a
declared schema and does its work in ``foreachBatch``. State lives in tables
under a state folder, written per micro-batch id: a replayed batch rewrites
its own partitions and reads only earlier batches' state, so a replay or a
restart from the checkpoint neither loses nor repeats anything.
"""
