"""Readers for tables and source files, and storage for job output."""
