"""Helpers that build row-level column expressions."""
