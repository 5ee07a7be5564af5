"""Incremental loads that merge deliveries into the silver and gold tables.

Loads are idempotent and order-independent: the resulting tables match a full rebuild.
"""
