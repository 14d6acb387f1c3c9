"""Named queries. Each is a function of (spark, data_dir) that returns a DataFrame.

Queries on sessions and hits accept any location supported by `traffic.open_traffic`. Those in
`scans` also accept a directory of raw files. The others require a directory of Parquet tables.
Queries that run a full job write to the shared scratch directory; call the function in
`clickyield.jobs` directly to choose the output location.

A module's `_sql` counterpart holds equivalent DuckDB queries, which the tests use as a reference.
"""
