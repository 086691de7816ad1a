"""Structured Streaming jobs that incrementally update tables from incoming files.

Rows can be duplicated or arrive days late, and none may be lost, so no watermark is used. Spark's
state store would then have to retain every key indefinitely, so these jobs keep state in partitioned
tables instead. Each micro-batch reads only the affected partitions or appends the changed keys.

Each job is a function that starts a stream. A companion named query takes `(spark, data_dir)`,
runs that stream over the files in a folder and returns the resulting table.
"""
