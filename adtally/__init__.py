"""adtally: hourly spend and funnel facts for recruitment advertising, on Spark.

Raw tracking events (clicks and application events keyed by time-based UUIDs)
are decoded, checked, deduplicated and rolled up per UTC hour, job, publisher,
campaign and ad group.  The facts feed spend, pacing and funnel reports, and
are loaded in full, incrementally against a run ledger, or continuously with
Structured Streaming.

Layout:

* ``adtally.functions`` - column expressions (TimeUUID decode/encode, client
  timestamp parsing, the fact measures).
* ``adtally.operators`` - lazy ``DataFrame -> DataFrame`` transforms.
* ``adtally.sources`` - readers and writers for the event log, dimensions
  and fact tables.
* ``adtally.plans`` - jobs that wire tables to operators: loads, the ledger,
  synthetic data and report runs over a table directory.
* ``adtally.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
