"""Structured Streaming versions of the log and rating jobs.

Every query keeps its progress (offsets and state) in a checkpoint folder, so
a stopped query restarts where it left off. Aggregates are emitted in update
mode through ``foreachBatch`` as an append-only change log tagged with the
micro-batch id; the current result is the latest row per key. A batch that
is replayed after a failure rewrites identical rows, which the latest-row
read absorbs, so nothing is counted twice. Row-level outputs use the
built-in file sink, which commits each batch exactly once.
"""
