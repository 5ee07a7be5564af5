"""Data quality, privacy and KPI jobs for airline operations data, on Apache Spark.

- ``functions``: column expressions that clean, parse and mask individual values.
- ``operators``: domain-agnostic, skew-tolerant DataFrame operators.
- ``sources``: workbook ingestion, Parquet layers, CSV exports and incrementally maintained tables.
- ``plans``: the airline jobs and reports, composed from the above.
- ``streaming``: the same cleaning and KPIs, updated incrementally as files arrive.
- ``llm``: optional operators that prepare text corpora for training language models.
"""
