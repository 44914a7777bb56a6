"""DataFrame-to-DataFrame operators of the three review analyses."""
