"""Structured Streaming jobs: running counts and staging as files land."""
