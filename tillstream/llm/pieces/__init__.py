"""SentencePiece encoding (using suffix-array matching) and decoding."""
