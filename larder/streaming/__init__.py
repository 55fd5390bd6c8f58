"""Incremental jobs built on Structured Streaming.

Each job processes the data that has arrived since its last run and then stops, so it can be scheduled as often
as needed. ``progress`` is the job's checkpoint directory and must be unique to one job and one target table.
No job sets a watermark, because late rows must never be dropped.
"""
