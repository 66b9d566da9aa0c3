"""Structured Streaming jobs: the normalizer, the detectors and the live monitors."""
