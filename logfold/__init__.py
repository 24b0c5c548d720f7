"""logfold: log, text and event-stream analytics on Spark DataFrames.

The library turns landed text (station events, web and access logs, address
rules, person records, prose) and message logs into typed tables, counts,
rankings, range lookups and streaming aggregates.  Every job is a lazy
DataFrame plan: parsing is made of column expressions, so Catalyst sees each
query from the file scan onwards.

Layout:

* ``functions``  - column expressions (field splitting, tokens, addresses,
  URL hosts, packed times, UTF-8 decoding).
* ``sources``    - readers and writers (landed tables, delimited text, JSON,
  JDBC, text and per-key sinks, stream sources).
* ``operators``  - reusable relational building blocks (counts, top-k,
  bucketed range lookup, interval overlaps, latest-per-key, offset gaps).
* ``plans``      - end-to-end batch jobs by domain.
* ``streaming``  - Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
