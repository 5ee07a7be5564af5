"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in a folder.

Each job produces the same result as its batch counterpart, regardless of how rows are batched or ordered. Data can
arrive arbitrarily late, so no job uses a watermark. Every table uses the batch id as its version and skips
batches that are already committed, which makes replay after a restart idempotent.
"""
