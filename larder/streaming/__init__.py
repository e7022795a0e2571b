"""Tables maintained incrementally with Structured Streaming.

Rows can arrive weeks late and must not be dropped, so no stream uses a watermark. The final tables are
independent of micro-batch boundaries and restarts.
"""
