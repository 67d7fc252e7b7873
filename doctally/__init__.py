"""doctally: distributed document-ledger merging and workload reporting on Spark.

The library folds uploaded spreadsheet lists of medical documents into a
deduplicated, month-partitioned Parquet ledger and reports how many documents
each staff member prepared for each department in a period.  Every step is a
DataFrame operator, so Catalyst plans the whole job and Spark runs it in
parallel over the cluster.
"""

__version__ = "0.1.0"
