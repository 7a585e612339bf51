"""Readers for the raw inputs and the catalog tables the layer jobs publish."""
