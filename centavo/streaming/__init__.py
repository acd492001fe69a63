"""Structured Streaming jobs. Each accepts a streaming DataFrame from any source and resumes from a checkpoint."""
