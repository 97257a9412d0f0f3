"""tidemark: layered (bronze/silver) loading of JSON market-data feeds on Spark.

The package keeps listing snapshots and intraday price bars current with
full-snapshot upserts, insert-only merges and mark-driven incremental loads
over many series at once, plus the cleaning, numbering, profiling and audit
steps around them. Everything is expressed as DataFrame / SQL /
Structured Streaming operations so Catalyst plans the work.
"""

__version__ = "0.1.0"
