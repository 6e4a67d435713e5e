"""tallyflow: streaming conversion analytics on Spark.

Contact records are published as JSON messages, ingested by a Structured
Streaming job that keeps a raw table plus per-micro-batch partial counts, and
the partial counts are merged back into totals, shares, rates and pivots.

Subpackages:

* ``functions``  column-level building blocks (JSON codec, CSV line splitting,
  flags and ratios).
* ``operators``  DataFrame -> DataFrame operators (metrics, dense numbering and
  chunking, merged reports, profiles, message checks, learned models).
* ``sources``    table readers and writers, the message transports and the
  CSV landing parser.
* ``streaming``  the ingest job, the chunked publisher and running aggregates.
* ``plans``      the bank-campaign preset: every job wired to its tables.
"""

__version__ = "0.1.0"
