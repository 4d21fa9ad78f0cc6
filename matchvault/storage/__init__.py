"""Storage layer for the archive, its aggregates and snapshots, and the text-log directory tree."""
