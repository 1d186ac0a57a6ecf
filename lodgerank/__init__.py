"""Behavioural features and personalised listing suggestions on Spark.

Operators take and return DataFrames (``lodgerank.operators``), sources and
sinks read and write the marketplace tables (``lodgerank.sources``), the
dataflows that tie them together live in ``lodgerank.plans`` and the
continuous versions in ``lodgerank.streaming``.
"""
