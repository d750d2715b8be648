"""Structured Streaming jobs over the activity log, exactly once and restart-safe."""
