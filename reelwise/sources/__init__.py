"""Readers and writers for input tables, delimited files, reports, versioned tables and models."""
