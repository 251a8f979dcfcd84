"""Text corpus preparation for language-model training: filtering, deduplication, tokenization, search and web archives.

The rest of the library does not depend on this package.
"""
