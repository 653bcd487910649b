"""Spark-native warehouse for macroeconomic indicators and daily equity prices.

The package turns landed feeds (indicator payloads, primary-feed price bars,
fallback-feed price payloads, a company dimension and build results) into
bronze, silver and gold tables, data-quality results, run summaries and
report datasets.  Every step is a DataFrame transformation planned by
Catalyst; nothing is collected to the driver.

Layout:

* ``functions``  - column expressions (dates, numbers, strings, statistics)
* ``sources``    - readers and parsers for the landed feeds
* ``operators``  - reusable DataFrame -> DataFrame operators
* ``plans``      - the bronze/silver/gold models, storage and the refresh
* ``streaming``  - Structured Streaming versions of the incremental jobs
* ``jobs``       - one callable per published dataset, taking
  ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
