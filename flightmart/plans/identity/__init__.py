"""Entity resolution for passenger records, to support the review of ID conflicts.

Records that share a value are linked to the earliest such record rather than pairwise, so the cost is
linear in the number of records even when a third of them share one address.
"""
