"""DataFrame transformations. Row-level operators support both batch and streaming DataFrames."""
