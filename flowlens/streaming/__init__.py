"""Structured Streaming jobs: file and topic sources, scoring, publishing."""
