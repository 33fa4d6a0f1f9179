"""chargelens: batch and streaming analytics for electric-vehicle charging data on Spark.

The library reads a station registry, daily per-charger usage summaries and a
per-charge log (typed Parquet tables, raw comma-separated extracts, CSV files,
uploaded workbooks or a JDBC database), cleans and validates them, builds a
star-schema warehouse and produces usage reports by district, hour, charger
type and station.

Layout:

* ``functions``  - column expressions (district rules, the parenthesis-aware
  split, surrogate keys, exact sums, distances).
* ``sources``    - readers and writers for every supported format.
* ``operators``  - DataFrame-to-DataFrame building blocks.
* ``plans``      - runnable jobs: each takes ``(spark, data_dir)``, reads the
  tables it needs and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
