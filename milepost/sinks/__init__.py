"""Writers: store snapshots, JSON lines and batch delivery."""
