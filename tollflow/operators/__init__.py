"""DataFrame transformations from log rows to report rows. None of them writes to a table."""
