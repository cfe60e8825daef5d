"""Batch jobs over a folder of landed topics, one module per application."""
