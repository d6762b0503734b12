"""Readers for the landing area and the project tables."""
