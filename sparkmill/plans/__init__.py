"""Named analysis jobs: each takes ``(spark, data_dir)`` and returns the job's DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  Jobs
that deliver a table (the clean claims, the model dataset, the diagnosis
table, the weekly series...) write it under the session's output folder and
return the written table.  Modules also carry, as constants, the same result
written in DuckDB SQL; the test suite checks each job against its SQL.
"""
