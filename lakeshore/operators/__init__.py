"""Reusable operators: keyed loads, upserts, row numbering, JSON shredding."""
