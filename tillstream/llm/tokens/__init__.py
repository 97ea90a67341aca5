"""Compact binary storage for token ids: tokenization, bit/byte plane compression and file I/O."""
