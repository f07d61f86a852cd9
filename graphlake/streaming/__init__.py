"""Structured Streaming jobs that consume the journal.

Messages can arrive weeks late and out of order, so these jobs never use watermarks or evict keys.
State is stored in tables in the job's directory. A micro-batch's output depends only on its input
and the state as of the previous batch, so replaying a batch after a crash is idempotent.
"""
