"""Readers for the point and item tables, their catalogs and raw line files."""
