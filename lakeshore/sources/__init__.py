"""Readers for the landing zone, lake tables and documents."""
