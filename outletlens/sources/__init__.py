"""Reading and writing the stored tables: sheet snapshots, the directory and fixed tables."""
