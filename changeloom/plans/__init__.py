"""Whole jobs: each reads named tables from a folder and returns its result DataFrame."""
