"""DataFrame-to-DataFrame jobs, one module per area of the sync."""
