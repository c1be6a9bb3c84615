"""Brute-force reference implementations of the queries in plain Python, independent of the library.

Each function named after a query takes a mapping of table names to lists of dicts and returns
the query's expected rows.
"""
