"""Structured Streaming jobs that keep live cells and series answers current."""
