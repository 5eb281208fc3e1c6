"""Continuous jobs on the message log read as a stream, exactly once across restarts."""
