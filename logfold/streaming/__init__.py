"""Structured Streaming jobs with checkpoints and append-only, replay-safe outputs."""
