"""Batch and streaming sources.  Every stream has a declared schema."""
