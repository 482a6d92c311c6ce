"""cabflow: taxi-trip ELT on Spark.

Loads landing CSV exports into a raw trips table, types and repairs the
records, keeps the latest version of every trip, maintains a star schema
(four dimensions and a fact table) with incremental upserts, reports
week-over-week trip growth and evaluates declarative data-quality checks.
Every operator is a DataFrame -> DataFrame function built on Spark's own
expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
