"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` plus optional settings and returns a DataFrame.

``data_dir`` is a directory of stored tables, as described in :mod:`stockcast.sources.warehouse`. Each ``*_sql``
module holds the DuckDB SQL equivalent of its sibling module; the tests check that both give the same results.
"""
