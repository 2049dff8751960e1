"""Streaming jobs, sinks, fan-out and the console tap."""
