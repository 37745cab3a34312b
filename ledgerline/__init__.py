"""ledgerline: a Spark-native loader for branch sales files.

Files land as raw bytes; a load fingerprints them, skips content it already
finished, archives the bytes, parses and validates every record against ordered
rules and a product catalog, quarantines bad or repeated records with a reason,
keeps one fact per business key with lineage to its file and record, and
recomputes exact-decimal revenue indicators.  Every step is a DataFrame
transformation, so the same code runs in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
