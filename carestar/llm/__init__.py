"""Text operators for preparing training corpora: language, quality, duplicates, leaks, tokens."""
