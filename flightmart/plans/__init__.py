"""Airline jobs and reports.

Every package has the same layout: modules of DataFrame transformations, a ``queries`` module that runs
them on a directory of source tables as ``query(spark, data_dir)``, and a ``sql`` directory with
equivalent SQL queries for the tests.
"""
