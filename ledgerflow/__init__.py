"""ledgerflow: incremental shop analytics on Spark.

Reusable DataFrame and Structured Streaming operators for high-water-mark extraction,
checkpointed file ingestion, data-quality rules with quarantine, deduplication,
referential-integrity checks, type 1 and type 2 slowly changing dimensions and idempotent
merges, composed into raw-to-clean-to-serving jobs that maintain an order-level sales fact.
"""

__version__ = "0.1.0"
