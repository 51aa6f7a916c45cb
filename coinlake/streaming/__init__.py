"""Structured Streaming jobs: continuous versions of the loads, restart-safe via checkpoints."""
