"""Jobs: functions of ``(spark, tables_dir)`` that read the tables and return a DataFrame.

Each job configures the session, loads the tables it needs from
``<tables_dir>/<name>.parquet`` and composes operators.  Jobs that write
(exports, raw tables, models, checkpoints) write under a fresh folder of the
shared root named by ``spark.checkpoint.dir``.
"""
