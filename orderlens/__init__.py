"""orderlens: marketplace order analytics on Apache Spark.

The package turns raw marketplace exports (order headers, item lines,
payments, reviews, customers, products, sellers, a category lookup and
zip-code coordinates) into one analytic row per order, then audits and
summarises that table.  Every operator is a lazy ``DataFrame -> DataFrame``
or ``Column -> Column`` function built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and picks the
join strategy from runtime sizes.

Layout:

* ``sources``   - declared schemas, readers for Parquet/CSV exports, sinks.
* ``functions`` - column expressions (timestamp parsing, day spans, exact
  half-to-even rounding, labels, calendar attributes, text normal forms).
* ``operators`` - reusable table operators (top-k, zero-filled domains,
  exact distributed percentiles, heavy hitters, data-quality checks).
* ``plans``     - the order fact build and everything computed from it:
  insights, audits, dashboard values, calendar, models, incremental merge.
* ``streaming`` - Structured Streaming versions of the daily counters.
* ``jobs``      - one ``(spark, data_dir)`` entry point per published query.
"""

__version__ = "0.1.0"
