"""Text preprocessing for language model training: cleaning, deduplication, scoring, encoding and archiving.

Nothing else in the library depends on this package.
"""
