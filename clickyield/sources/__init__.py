"""Readers and writers for the input and output formats of web traffic data."""
