"""Ready-to-run queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only extract (see :mod:`watchtide.sources.extract`). Queries that run a job
use a scratch lakehouse and return the output that the job wrote to it.

Most queries have a ``.sql`` file of the same name alongside them, with a reference implementation
in plain DuckDB SQL that is not optimized for scale. The tests compare each query against it.
"""
