"""DataFrame transformations that process all series at once."""
