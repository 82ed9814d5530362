"""Readers and writers: tables, CSV uploads, JSON requests and published outputs."""
