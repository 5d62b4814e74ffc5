"""Fiscal-calendar and panel-sales analytics on Spark.

The package rolls company fiscal calendars to a weekly data cutoff, finds
53-week-year quarters, builds adjusted date windows around them and produces
year-over-year panel sales, panel denominators and correction ratios. Every
operator is a plain function from DataFrames to a DataFrame built from
Spark's own functions, so Catalyst plans and distributes the work.

Subpackages:

* ``functions`` - column expressions (labels, cutoff dates, names, amounts).
* ``sources`` - declared schemas, readers, writers and the SQL batch runner.
* ``operators`` - the calendar, extra-week, sales, denominator and report
  operators, plus data-quality checks.
* ``plans`` - whole jobs that read inputs from a folder and publish outputs.
* ``streaming`` - incremental ingestion of daily sales deliveries.
"""

__version__ = "0.1.0"
