"""Table builds and end-to-end loads of each profile.

Every job function takes ``(spark, tables_dir)``, reads the input tables it
needs from ``<tables_dir>/<name>.parquet`` and returns a DataFrame.
"""
