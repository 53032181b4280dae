"""Batch jobs that read inputs, write output tables and report their results."""
