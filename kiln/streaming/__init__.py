"""Structured Streaming jobs whose final state equals the matching batch job."""
