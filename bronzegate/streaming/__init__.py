"""Structured Streaming jobs. All of them keep late-arriving rows and resume from their checkpoints."""
