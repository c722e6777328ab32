"""Data sources: HTTP requests, landed responses, saved documents and input tables."""
