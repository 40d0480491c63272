"""Structured Streaming jobs. Each keeps a checkpoint and writes its output exactly once."""
