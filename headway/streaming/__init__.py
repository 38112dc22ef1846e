"""Structured Streaming jobs that follow feeds as their files land."""
