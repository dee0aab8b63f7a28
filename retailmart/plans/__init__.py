"""Batch jobs grouped by domain: ``events``, ``retail`` and ``search``.

In each domain, ``queries`` runs the jobs on a directory of raw tables, and ``sql`` provides the
equivalent DuckDB reference queries for the tests.
"""
