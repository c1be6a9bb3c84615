"""Jobs and analyses, each exposed as a ``(spark, folder)`` function returning a DataFrame.

``folder`` contains the input tables and is treated as read-only. Queries that persist data write
to a new warehouse in the cluster's shared storage and return the result read back from it.

The ``*_sql`` modules provide equivalent DuckDB SQL, used as a reference in the tests.
"""
