"""Structured Streaming jobs.

Readings arrive up to a year late and reports up to five years, and none may be dropped. A watermark could not
evict any state, so Spark's state store would grow into a second copy of the data. These jobs keep their
state in the tables that they maintain instead, and a micro-batch reads only the buckets that it can affect.
"""
