"""Named queries over a directory of the service's tables.

Every public function of the modules in ``catalog.MODULES`` takes ``(spark, data_dir)`` and returns a DataFrame.
A query that runs a job gives it a new working directory and returns the output written there. Where a query can be
expressed in SQL, ``sql/<name>.sql`` holds a DuckDB reference implementation, and the tests compare the results.
"""
