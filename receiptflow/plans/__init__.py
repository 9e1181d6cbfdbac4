"""Predefined jobs over a folder of tables, each a function taking ``(spark, folder)``.

A plan composes sources, operators and sinks and returns its result. All writes go to a new
directory under ``spark.checkpoint.dir``; the input folder is never modified.

Plans that can be expressed in SQL have a matching ``*_SQL`` constant in DuckDB's dialect.
It is an independent reference implementation that the tests compare with the plan's output.
"""
