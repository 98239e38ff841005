"""DataFrame -> DataFrame transformations, one module per monitoring domain."""
