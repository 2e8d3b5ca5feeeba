"""End-to-end jobs over an example folder of Parquet tables.

Every job is a function `(spark, folder) -> DataFrame` that reads the tables it
needs from `folder`, so its work grows with them.
"""
