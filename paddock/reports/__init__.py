"""Reports and jobs over a delivery log, one function per query."""
