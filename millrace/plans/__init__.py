"""Predefined queries over a directory of the service's tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that run a job write its output
under the session's checkpoint directory and return that output. Each ``*_sql`` module holds the equivalent DuckDB SQL
for its sibling module, which the tests use to compute expected results.
"""
