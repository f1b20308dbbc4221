"""Batch jobs that read and write the datasets of a lake."""
