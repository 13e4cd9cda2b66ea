"""DataFrame-to-DataFrame operators over the raw tables and the catalog."""
