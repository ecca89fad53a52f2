"""starloom: a dimensional warehouse on stock Apache Spark.

Raw customer CSV drops are streamed into an append-only bronze table, cleaned,
quality-checked and folded into Type 1 and Type 2 slowly changing dimensions.
Retail exports are published as a star and a snowflake model with a generated
calendar and answered with sales reports.

Layout:

* ``functions``  column expressions (cleaning, parsing, calendar attributes)
* ``sources``    reading and writing tables, CSV folders and versioned tables
* ``operators``  DataFrame -> DataFrame building blocks (joins, merges, checks)
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming ingestion and continuous loads
"""

__version__ = "0.1.0"
