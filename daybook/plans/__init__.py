"""Warehouse jobs, organized by subject area.

Each subject area has DataFrame transformations that implement its logic, and jobs of the form
``job(spark, data_dir)`` that apply them to the tables in a data directory. Jobs that write tables accept a
``warehouse``, which defaults to a new one in scratch space.

The ``.sql`` files alongside the code are reference implementations of each result in plain DuckDB SQL.
The tests compare the two.
"""
