"""End-to-end jobs, from stored inputs to results.

``stages`` and ``runs`` implement the staged pipeline, ``answers`` queries a completed run, and ``streams`` sets up the
streaming jobs.

Each subpackage holds the queries for one topic: functions that take ``(spark, data_dir)`` and read the input tables
in ``data_dir``. Queries that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` file next to a query is its reference implementation in plain DuckDB SQL, and
the tests compare the two results.
"""
