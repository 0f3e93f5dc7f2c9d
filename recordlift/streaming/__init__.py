"""Continuous migrations with Structured Streaming. The batch operators run unchanged on each micro-batch."""
