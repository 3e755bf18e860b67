"""plinth: DataFrame operators and jobs for cleaning, checking and analysing tables on Spark.

The library is a set of plain functions over Spark DataFrames:

* ``plinth.functions``  - column expressions (banding, parsing, rounding, matching).
* ``plinth.operators``  - DataFrame -> DataFrame operators (filters, aggregates, windows,
  reshaping, quality checks, table updates, distributed matrices).
* ``plinth.sources``    - readers and writers (CSV, versioned Parquet tables, matrix files).
* ``plinth.plans``      - jobs that read named tables from a folder and compose operators.
* ``plinth.streaming``  - the incremental file-landing job on Structured Streaming.
* ``plinth.concurrency`` - running independent output jobs side by side.

``python -m plinth`` lists and runs the jobs from the command line.
"""

__version__ = "0.1.0"
