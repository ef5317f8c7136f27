"""DataFrame transformations that do not modify any data store."""
