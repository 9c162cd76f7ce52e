"""Readers for the lead service's tables and raw export files."""
