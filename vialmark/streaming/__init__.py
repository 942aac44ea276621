"""Incremental table updates from incoming files, using Structured Streaming.

No watermark is used because corrections must be applied however late they arrive. A stopped
stream resumes from its checkpoint, and reprocessing a micro-batch is idempotent.
"""
