"""DataFrame-to-DataFrame operators over the rental tables."""
