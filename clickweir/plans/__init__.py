"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A plan only connects input tables to an analysis, a job or a model. Plans that write output use a scratch directory
under `spark.checkpoint.dir`. Where a result can be specified exactly, a `*_SQL` constant next to the plan provides
an unoptimized reference query in DuckDB SQL, and the tests compare the two.
"""
