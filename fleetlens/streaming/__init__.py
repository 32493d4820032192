"""Monitors: Structured Streaming jobs that incrementally update a table as events arrive.

Agents that were offline deliver events weeks late, and some clocks are skewed by years, so no monitor uses a
watermark. Results are independent of arrival order, micro-batch boundaries, and restarts.
"""
