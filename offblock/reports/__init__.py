"""Punctuality reports over the fact table."""
