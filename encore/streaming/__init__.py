"""Structured Streaming jobs: incremental counts with checkpointed state."""
