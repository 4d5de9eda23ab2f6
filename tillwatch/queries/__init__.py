"""Predefined queries: ``query(spark, data_dir) -> DataFrame`` over a folder of Parquet tables.

A query that wraps a job runs it end to end, writes its outputs to a scratch folder and returns
the stored result. Each query's ``*_SQL`` constant is a reference implementation in DuckDB SQL,
written for clarity rather than scale; the tests compare the two.
"""
