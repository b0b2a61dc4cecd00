"""Predefined queries and jobs over a data folder, each with the signature ``(spark, data_dir)``.

The data folder is treated as read-only: jobs write all tables and exports to a new location in the
shared checkpoint folder. The ``*_SQL`` constant next to each query is a DuckDB reference query,
written independently of the Spark code, and the tests compare their results. The reference SQL omits
nondeterministic columns, such as those derived from the current time or a random id.
"""
