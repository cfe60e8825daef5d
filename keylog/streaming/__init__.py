"""Structured Streaming versions of the jobs, over folders of landed topic files."""
