"""Data quality reports: raw data profiles and the impact of cleaning and masking."""
