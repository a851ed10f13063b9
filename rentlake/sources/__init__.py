"""Readers and writers for the source database and the lake layers."""
