"""Built-in queries. Each takes ``(spark, data_dir)`` and reads the input tables from that directory.

Queries that run a job use a new scratch location and return the job's stored output. Arrays in results are
joined with ``|``. Queries expressible in SQL have an equivalent in ``sql/<query>.sql``; see ``crosscheck``.
"""
