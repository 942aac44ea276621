"""DataFrame transformations that build the price tables."""
