"""End-to-end jobs over a folder of ``<table>.parquet`` inputs.

Every function here takes ``(spark, tables_dir)`` (jobs also take an output folder), reads
the tables it needs under declared schemas and returns the result as a DataFrame.
"""
