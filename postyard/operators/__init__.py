"""DataFrame -> DataFrame transforms, one module per area of the data work."""
