"""Convert plain-text transcripts to canonical chat turns using a line-level hidden Markov model."""
