"""Structured Streaming jobs that update tables incrementally as files arrive in the landing zone."""
