"""Structured Streaming forms of the jobs: bounded file streams, watermarks, stateful operators
and idempotent sinks. Each job writes to folders given as arguments and keeps its progress in a
checkpoint folder, so a stopped query resumes where it left off."""
