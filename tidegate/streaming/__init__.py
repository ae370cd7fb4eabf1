"""Streaming jobs that watch a directory and incrementally update a table as files arrive."""
