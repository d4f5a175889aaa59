"""DataFrame-to-DataFrame operators.  They never collect rows or print."""
