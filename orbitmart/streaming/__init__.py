"""Structured Streaming jobs that incrementally update warehouse tables as feed data arrives."""
