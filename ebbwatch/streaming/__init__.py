"""Structured Streaming jobs. Each resumes from its checkpoint and keeps late events."""
