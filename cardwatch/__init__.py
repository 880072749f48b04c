"""cardwatch: card-transaction risk scoring on Apache Spark.

The package validates raw JSON transaction messages against a strict event
contract, computes per-card risk features (ten-minute rolling count and spend,
impossible travel), scores every transaction with a trained model or with
fallback rules, writes day-partitioned transaction and alert tables, and
answers audit, training and monitoring questions over those tables.  Every
operator takes and returns DataFrames so that batch backfills and Structured
Streaming jobs share the same logic.
"""

__version__ = "0.1.0"
