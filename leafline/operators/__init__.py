"""DataFrame-to-DataFrame transformations. They are independent of storage locations and never modify stored data."""
