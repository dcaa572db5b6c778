"""Structured Streaming jobs and utilities for replaying archived deliveries into them."""
