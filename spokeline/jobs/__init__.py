"""Batch jobs that apply operators, write tables and report their results."""
