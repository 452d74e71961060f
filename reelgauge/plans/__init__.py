"""Film and weather pipelines, built from the operators.

In each package, ``queries`` runs the jobs against a directory of input tables, and ``sql`` holds
the equivalent DuckDB reference queries used to test them.
"""
