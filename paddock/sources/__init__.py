"""Sources: raw-file scans, tables over raw files, and the delivery log."""
