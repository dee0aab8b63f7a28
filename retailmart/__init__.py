"""Spark jobs for a web shop's event metrics, retail marts and document search.

``functions`` holds column expressions, ``sources`` the readers and stored tables, ``operators``
the reusable DataFrame algorithms, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
