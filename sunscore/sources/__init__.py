"""Readers for the typed sample tables and the delivered CSV lines."""
