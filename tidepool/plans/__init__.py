"""Whole named jobs.  Every job takes ``(spark, tables_dir)`` plus keyword
parameters, reads the Parquet tables it needs from ``tables_dir`` and returns
a DataFrame.  Jobs that publish results also write them under a fresh folder
in the session's checkpoint root (or ``output_dir`` when given).

Module-level ``*_SQL`` constants state what a job returns in DuckDB SQL over
the same tables registered as views under their names; the tests compare the
two.
"""
