"""Declared schemas, table readers, the quote-feed source and table writers."""
