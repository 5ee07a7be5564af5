"""Generic DataFrame operators, parameterized by column names and thresholds, with no airline-specific logic.

Each is designed for skewed data in which a single key may account for a third of all rows.
"""
