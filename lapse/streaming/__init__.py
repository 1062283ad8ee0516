"""Structured Streaming versions of the checks counts, the availability pass and the loads."""
