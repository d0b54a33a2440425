"""Readers for the engine's inputs: stored tables, JSON dumps and arrays, topics and pages."""
