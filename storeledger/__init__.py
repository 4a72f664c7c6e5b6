"""Retail margin, inventory and customer analytics as Spark DataFrame jobs.

The package turns two e-commerce tables, order lines and stock units, into
profitability, inventory-efficiency and customer-segmentation reports. Every
report is a pure function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst prunes columns, pushes period filters into the
Parquet scan and plans joins and aggregations for the cluster it runs on.

Subpackages:

* ``functions``: column expressions shared by the reports (periods, month
  keys, exact money, rounding, scores).
* ``sources``: declared schemas, table readers and the cleaning loaders.
* ``operators``: the reports and the reusable steps they are made of.
* ``plans``: jobs that read tables from a folder, run reports and write them.
* ``streaming``: Structured Streaming versions of the ingest and reports.
"""

__version__ = "0.1.0"
