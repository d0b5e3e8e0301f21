"""Readers for stored tables, CSV delivery folders and catalog files."""
