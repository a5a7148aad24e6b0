"""Structured Streaming jobs. Each takes its source, sinks and a :class:`~.runner.StreamRunner`."""
