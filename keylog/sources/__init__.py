"""Landed topics (Parquet folders), binary record codecs and table sinks."""
