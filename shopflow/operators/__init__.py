"""DataFrame-to-DataFrame operators; batch or streaming unless noted."""
