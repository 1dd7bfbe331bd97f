"""Incremental analyses built on Structured Streaming.

Trips can arrive days or weeks late and must still be counted, so no job sets a watermark. All jobs
resume after a restart without losing or duplicating rows.
"""
