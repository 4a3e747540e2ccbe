"""Reusable DataFrame operators for sliding windows, pairing and runs."""
