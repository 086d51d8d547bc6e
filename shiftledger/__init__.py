"""shiftledger: workforce-cost analytics on Apache Spark.

The library turns employee and timesheet records into a monthly mart of what
an hour of work costs in each branch. It keeps the latest loaded version of
each record, applies daily batches as keyed inserts and updates, reads landed
CSV files with a fixed schema, and offers the reports a payroll team runs on
top of the mart.

Layout:

* ``functions``  - column expressions (punch arithmetic, periods, comparisons).
* ``operators``  - DataFrame -> DataFrame building blocks and reports.
* ``sources``    - table readers, landed-file parsing, the table store, JDBC.
* ``plans``      - jobs that read named tables from a folder and run an operator.
* ``streaming``  - Structured Streaming versions of the daily loads.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
