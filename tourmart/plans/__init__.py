"""Batch jobs, with one package per subject area.

In each package, ``jobs.py`` holds the entry points, which take a session and a directory of tables.
The other modules implement the logic as DataFrame transformations. Where possible, ``sql/`` has a
reference implementation of each job in plain DuckDB SQL; the tests compare the two results.
"""
