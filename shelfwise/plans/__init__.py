"""End-to-end jobs.

Every job listed in a module's ``__all__`` takes ``(spark, data_dir)``, reads the tables in that data directory and
returns a DataFrame. Settings are keyword arguments. Jobs that persist output take a ``workspace`` directory and fall
back to scratch space without one. Jobs that use the data directory's stored model accept a ``model_path`` to load a
model saved by a training job instead. ``stages`` exposes the steps of the experiment as functions that take paths.

The ``*_sql`` modules contain plain DuckDB SQL reference queries for the corresponding jobs, which the tests compare
results against.
"""
