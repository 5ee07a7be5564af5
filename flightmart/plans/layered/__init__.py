"""Medallion pipeline: workbooks to string-typed bronze, to cleaned and masked silver, to a gold star schema.

Flight times are read as time-of-day strings, and rows are deduplicated by id, keeping the first.
"""
