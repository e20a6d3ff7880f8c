"""Reusable DataFrame transformations, independent of data directories and workspaces."""
