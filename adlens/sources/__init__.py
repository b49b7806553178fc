"""Readers for raw logs, typed logs and dictionaries."""
