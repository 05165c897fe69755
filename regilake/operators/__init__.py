"""DataFrame -> DataFrame operators over the register snapshots."""
