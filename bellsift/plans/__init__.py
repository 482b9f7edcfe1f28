"""Named queries: functions that take `(spark, data_dir)` and compose sources, screens and sinks.

Queries that write intermediate tables also accept an `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`. Each module has a matching `*_sql` module with an independent reference
implementation in DuckDB SQL, and the tests compare the results of the two.
"""
