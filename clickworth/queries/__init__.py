"""Named queries that run each pipeline step, report and job on a directory of exports.

A query is a function ``(spark, folder) -> DataFrame``, where ``folder`` holds the input tables as ``<name>.parquet``.
Configurable queries take a ``config``, which defaults to ``COBALT_WREN``. Queries that write tables take an ``output``
directory, which defaults to a scratch directory that exists for the lifetime of the Spark application.

If a query's result under the default config can be expressed in plain SQL, the equivalent statement is stored next to
it as ``<name>.sql``, and the tests compare the two. See ``clickworth.queries.sql``.
"""
