"""Readers with explicit schemas, text-line parsers and loaders."""
