"""Analytics jobs, organised as one package per domain.

In each package, the domain modules contain DataFrame-to-DataFrame transformations. ``jobs`` connects
them to the warehouse: every public function there takes ``(spark, data_dir)`` and returns the job's
result, and those that write tables also take ``output``. ``sql`` contains the equivalent SQL queries.
"""
