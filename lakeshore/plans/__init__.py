"""Jobs over the landing zone, the lake, the catalog and JSON documents.

Every public job takes ``(spark, folder)`` where ``folder`` holds the input
tables as Parquet files, and returns a DataFrame.
"""
