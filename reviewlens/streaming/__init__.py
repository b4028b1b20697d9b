"""Structured Streaming jobs: continuous reports, de-duplication and scoring."""
