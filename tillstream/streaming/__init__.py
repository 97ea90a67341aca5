"""Structured Streaming jobs. Each `start_*` function returns its running queries; `await_all` monitors them."""
