"""Shared column expressions for timestamps, monetary amounts, distances and text."""
