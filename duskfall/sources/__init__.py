"""Readers for raw episode files and for the four record tables."""
