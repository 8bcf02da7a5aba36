"""auditflow: incremental audit-log extraction and de-duplication on Spark.

The library answers one audit question over Windows event logs kept by a log
shipper: on which hosts was an account active, and which distinct actions did
it perform there?  Every step is a DataFrame transformation, so Catalyst
pushes filters and column pruning into the scan and the work spreads over the
cluster; only index names (a small control list) ever reach the driver.

Sub-packages:

* ``functions`` - column expressions (first sentence, action key, tokens).
* ``sources``   - explicit schemas and readers for stored events, exported
  search pages, ledgers and earlier reports.
* ``operators`` - filters, first-row de-duplication, anti joins, statistics.
* ``sinks``     - CSV, Parquet and text report writers, the ledger.
* ``plans``     - end-to-end jobs, monitoring queries and the incremental
  runner that commits report and ledger together.
* ``streaming`` - Structured Streaming forms of the jobs.
"""

UNKNOWN = "Неизвестно"
