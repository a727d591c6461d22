"""Batch jobs that read input files and write results."""
