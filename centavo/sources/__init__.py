"""Readers and writers for file formats, uploads, stored tables and generated data."""
