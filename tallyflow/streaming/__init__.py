"""Structured Streaming jobs: the same word counts, sliding windows and deliveries as the
batch plans, run incrementally with checkpoints so a stopped job resumes where it left
off."""
