"""DataFrame transformations used to build the forecast."""
