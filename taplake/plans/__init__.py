"""Batch jobs that validate their input, apply operators and write to the given paths."""
