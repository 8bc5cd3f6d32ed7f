"""Data sources and sinks: topics, subscriptions, drop folders and tables."""
