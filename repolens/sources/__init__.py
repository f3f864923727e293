"""Readers of the warehouse inputs and of published releases."""
