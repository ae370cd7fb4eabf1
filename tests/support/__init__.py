"""Shared test data builders, reference implementations and assertion helpers."""
