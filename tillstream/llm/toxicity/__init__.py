"""Toxicity scoring using a support vector machine with a subsequence string kernel and Nyström landmarks."""
