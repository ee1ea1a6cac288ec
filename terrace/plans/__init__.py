"""Named jobs over a folder of tables.

Every public job here takes ``(spark, base)``, where ``base`` is the folder holding the tables
as ``<base>/<name>.parquet``, and returns a lazy DataFrame. Jobs that publish tables or write
audit events also exist in forms that take explicit output paths.
"""
