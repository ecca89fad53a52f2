"""DataFrame-to-DataFrame building blocks: joins, merges, checks, reports."""
