"""Definitions, loader and readers for the 13 tables of the film catalogue."""
