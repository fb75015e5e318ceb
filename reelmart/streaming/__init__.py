"""Structured Streaming versions of the batch loads and reports.

Records can be duplicated or arrive weeks late, and each must count exactly once. The streams
therefore use no watermarks, and results are independent of batch boundaries, arrival order and
restarts.
"""
