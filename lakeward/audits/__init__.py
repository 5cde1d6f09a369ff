"""Profiles and checks of the source tables and bucket listings, run before the upkeep
jobs."""
