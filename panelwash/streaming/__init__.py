"""Structured Streaming jobs that incrementally update stored tables.

Phones may upload data days or months late, so no job sets a watermark and late rows are never dropped. Unbounded
state is therefore kept in batch tables rather than in executor state stores, and each micro-batch is processed by
the skew-safe batch operators. Each table tracks the micro-batches it has committed, so replaying one after a
failure is idempotent.

Every ``start_*`` function returns the running query. Without ``every``, it processes the available data and
stops; with a trigger interval such as ``"1 minute"``, it keeps running.
"""
