"""DataFrame operators: MinHash signing, LSH bucketing, pairs, components."""
