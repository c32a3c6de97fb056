"""DataFrame-to-DataFrame operators over landed payloads and stored tables."""
