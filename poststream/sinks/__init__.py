"""Writers: table snapshots, topic publishing and quarantine tables."""
