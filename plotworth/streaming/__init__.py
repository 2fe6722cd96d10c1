"""Streaming jobs that update stored results as files arrive, with exactly-once semantics across restarts."""
