"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of standard tables.

They are configured for the shop at ``shop.example.com`` and its versions ``v1`` and ``v2``.
Queries that run a job write to a scratch directory; call the job directly to keep its output.

Most queries have a matching ``*_SQL`` constant with a straightforward DuckDB reference
implementation. The tests compare the two results.
"""
