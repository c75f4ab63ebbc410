"""Structured Streaming jobs for incoming transactions; each resumes from its checkpoint."""
