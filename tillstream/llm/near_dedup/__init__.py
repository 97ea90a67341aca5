"""Near-duplicate detection by weighted Jaccard similarity: BagMinHash, LSH banding and exact verification."""
