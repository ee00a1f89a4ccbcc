"""Readers for the trip files, the for-hire tables, the base list and the report history."""
