"""Spark-native reporting over a telecom retail outlet network.

Sheets uploaded as versioned snapshots are cleaned, enriched with each outlet's owner from the
outlet directory, and turned into reports; the directory itself is maintained through batched
edits. Every function builds a lazy DataFrame plan; nothing is collected to the driver except
small control values (versions, counts, validation results).
"""

__version__ = "0.1.0"
