"""Structured Streaming jobs that keep the catalog and its reports current as export files land."""
