"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

Late data is never dropped, so watermarks cannot be used and a state store would have to retain
every message indefinitely. State that grows with message volume is therefore kept in
date-partitioned tables. Each micro-batch reads only the stored rows it could match and writes only
those that change. The state store is reserved for state bounded by fleet size. All writes are
idempotent, so replaying a batch neither loses nor duplicates rows.
"""
