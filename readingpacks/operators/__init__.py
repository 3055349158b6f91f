"""DataFrame-to-DataFrame transformations for the consultation data."""
