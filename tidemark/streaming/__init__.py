"""Structured Streaming forms of the loads, checkpointed and restartable."""
