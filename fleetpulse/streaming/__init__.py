"""Structured Streaming consumers and live reports over the message topics."""
