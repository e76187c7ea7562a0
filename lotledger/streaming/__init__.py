"""Structured Streaming jobs that update tables incrementally.

Each job processes all available data and then returns its table, so it can be scheduled as often as needed. Progress
and state are checkpointed in the warehouse, and the next run resumes from there. No job uses a watermark, because
late-arriving tax records must not be dropped.
"""
