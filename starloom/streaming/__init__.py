"""Structured Streaming jobs. Each stores its checkpoints and tables in one directory and can be stopped at any time.

Results are independent of row arrival order and micro-batch boundaries.
"""
