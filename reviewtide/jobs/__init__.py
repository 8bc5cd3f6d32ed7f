"""Batch jobs for publishing messages and for loading and maintaining tables."""
