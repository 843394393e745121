"""The jobs' DataFrame plans, with reference SQL beside them.

Each ``<name>.sql`` file next to these modules states in plain SQL what the
plan of the same name returns; the test-suite runs it on DuckDB over the same
tables and compares.  See :func:`tallyhawk.plans.reference.reference_sql`.
"""
