"""Checkpointed Structured Streaming queries of the monitoring flow."""
