"""Preparing text corpora for model training: cleaning, de-duplication, filtering, mixing, sharding.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to a folder of tables (``documents``, ``pages``, ``labels`` ...).
"""
