"""Structured Streaming jobs over saved pages, availability records and counter readings.

Every job reads its table as a file stream with a declared schema, keeps its
progress in a checkpoint folder and can be stopped and restarted at any point:
each micro-batch either writes through Spark's exactly-once file sink or
overwrites a folder named after its own batch id, so a replayed batch replaces
what it wrote before instead of adding to it.
"""
