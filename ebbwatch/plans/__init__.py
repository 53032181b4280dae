"""Predefined queries over a capture directory, each a function of ``(spark, data_dir)``.

Queries run the same operators and jobs as production, writing any output to a scratch directory.
Each ``*_sql`` module reimplements its sibling module's queries in DuckDB SQL for the tests.
"""
