"""End-to-end jobs over the raw bank tables.

Every job takes ``(spark, raw_dir)``: ``raw_dir`` is the folder holding the
landed raw tables (``cust_snapshot.parquet``, ``acct_changes.parquet`` ...).
Jobs that publish tables write them under a fresh folder inside the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back from storage.
"""
