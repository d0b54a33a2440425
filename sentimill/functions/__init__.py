"""Column expressions: text cleaning and tokens, labels, message codecs."""
