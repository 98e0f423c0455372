"""Structured Streaming forms of the jobs: stateful operators and runners."""
