"""Readers for input data and writers for results."""
