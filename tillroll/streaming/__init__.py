"""Structured Streaming jobs that incrementally update the batch results as files arrive.

No job uses a watermark, because duplicates and late rows must be detected after any delay.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
