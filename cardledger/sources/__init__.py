"""Readers and writers of the issuer's tables, feed files and catalogs."""
