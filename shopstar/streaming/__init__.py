"""Structured Streaming jobs over arriving carts."""
