"""Readers: stored events, exported search pages and job state."""
