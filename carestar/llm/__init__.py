"""Training-data operators for text corpora: language, quality, duplicates, leaks, secrets, tokens and archives."""
