"""Storage layer: the inbox, raw zone, partitioned tables, catalog and scratch space."""
