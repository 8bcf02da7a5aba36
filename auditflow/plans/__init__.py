"""End-to-end jobs, monitoring queries and the incremental runner."""
