"""Catalog reports. The data directory may contain raw feeds or a loaded namespace."""
