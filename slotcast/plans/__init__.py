"""Batch jobs that read and validate input, write output and report run metrics."""
