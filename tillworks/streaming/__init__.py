"""Tables maintained incrementally with Structured Streaming.

Late and duplicate rows can arrive with unbounded delay, so no job sets a watermark. Results depend
only on the rows received, not on arrival order, batch sizes or restarts.
"""
