"""Jobs and reports with their default settings, each a function of ``(spark, data_dir)``.

``data_dir`` holds one ``NAME.parquet`` per table in :mod:`tidegate.sources.tables`. The ``*_SQL``
constant next to a query is its reference implementation in DuckDB SQL; the tests compare the two.
"""
