"""Column expressions: key hash, message codecs and value checks."""
