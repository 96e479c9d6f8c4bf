"""Export readers and table persistence on shared storage."""
