"""Readers and writers: raw exports, raw text lines, the written catalog."""
