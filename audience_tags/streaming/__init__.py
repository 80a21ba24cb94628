"""Profiles maintained from a streamed event log."""
