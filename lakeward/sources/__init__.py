"""Readers: catalog tables, object listings and whole-file JSON."""
