"""Composite jobs and named queries over a folder of delivered tables."""
