"""Operators that turn a document corpus into clean, packed training data."""
