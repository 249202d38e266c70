"""DataFrame transformations for data preparation, sampling, pairwise operations and evaluation."""
