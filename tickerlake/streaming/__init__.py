"""Incremental and streaming curation of delivered bars."""
