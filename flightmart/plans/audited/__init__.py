"""The audited job: clean the four tables, log every decision, mask PII with a salt, and export KPIs.

Flight times are read as timestamps. Unlike the layered job, it compares strings exactly and never drops rows
silently: rows are flagged, re-keyed or quarantined, and each action is recorded in the anomaly log.
"""
