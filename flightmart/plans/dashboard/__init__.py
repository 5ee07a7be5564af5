"""Operations dashboard tables, computed from the silver or gold layer.

Payments are always aggregated per booking before joining, so a booking with multiple payments is counted once.
"""
