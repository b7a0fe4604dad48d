"""Structured Streaming jobs: continuous loads, merges, rule counts and request answers.

Every stream keeps a checkpoint, so a restart continues with the first
source file not yet committed. Each micro-batch is applied with writes that
are idempotent for that micro-batch (day or bucket replacement, or output
folders keyed by the micro-batch id), so a micro-batch replayed after a
failure changes nothing a second time.
"""
