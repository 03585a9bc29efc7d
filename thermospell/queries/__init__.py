"""Built-in queries: functions of ``(spark, data_dir)`` over the tables in ``sources.tables``.

A query that persists tables writes them to a new folder under ``spark.checkpoint.dir``. To choose the folder
or other parameters, call the underlying job in ``plans`` or ``streaming``.

Where a query can be expressed in SQL, the constant below it holds a DuckDB reference implementation, written
for clarity rather than speed. The library never runs that SQL; the tests compare the two results.
"""
