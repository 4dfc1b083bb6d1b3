"""eventlake: ingest JSON game events whose schemas drift, on Spark.

The library reads message envelopes (from files, a message stream or a
generator), archives every raw payload, infers and widens one schema per
event type, routes conforming rows into per-type Parquet tables, parks or
dead-letters rows that do not fit, and merges staging tables back later.

Everything is expressed as DataFrame -> DataFrame functions so the same
operators serve batch jobs, Structured Streaming ``foreachBatch`` bodies and
reporting queries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
