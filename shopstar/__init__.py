"""shopstar: a Spark-native sales warehouse for an online shop.

It lands nested user, product and cart documents, validates, deduplicates and
normalizes them, enforces minimum order quantities, loads a star schema of
three dimensions and a sales fact idempotently, and reports revenue and units
by buyer location, product, brand and month, with audits of every rule.

Modules:
    functions  column expressions (white-space stripping, name and e-mail
               patterns, date parsing, money rounding, month labels)
    sources    raw table scans, JSON array files and directory ingest, JDBC
    operators  DataFrame -> DataFrame building blocks (filters, cleansers,
               keep-first dedupe, cart lines, star deltas, reports)
    plans      composite jobs (cleaning pipelines, star load, audits,
               incremental and recovery loads, publication)
    streaming  Structured Streaming cart load and daily revenue
"""

__version__ = "0.1.0"
