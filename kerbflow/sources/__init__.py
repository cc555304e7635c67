"""Readers and writers for tables and interchange formats, each with an explicit schema."""
