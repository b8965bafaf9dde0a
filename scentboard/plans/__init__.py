"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Queries are grouped into one package per subject. The ``.sql`` files next to each ``queries.py``
contain the equivalent DuckDB SQL; the tests compare the results of the two.

Queries that write output use a new work folder inside the session's shared folder. To write to a
custom location, call the job in ``scentboard.jobs`` or ``scentboard.streaming`` instead.
"""
