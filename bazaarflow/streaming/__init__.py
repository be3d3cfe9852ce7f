"""Structured Streaming versions of the event summary, the log counts and the
sales report refresh.  State lives in the checkpoint; sinks are replay-safe."""
