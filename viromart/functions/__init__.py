"""Shared column expressions that define each domain concept in one place."""
