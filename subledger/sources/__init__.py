"""Reading, conforming, snapshotting and exporting the stored tables."""
