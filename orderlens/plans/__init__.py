"""Query and job entry points over a folder of raw tables.

Every function here takes a ``SparkSession`` and the folder holding the raw
tables (``{folder}/{table}.parquet``) and returns a DataFrame. Jobs that
write stage outputs also take an output folder.
"""
