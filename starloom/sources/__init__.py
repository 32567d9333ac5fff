"""Readers for the source order system: full extracts, CDC rows and CDC messages."""
