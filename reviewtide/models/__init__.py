"""Models fitted to historical statistics."""
