"""Structured Streaming front ends of the load and of notice flattening."""
