"""Writers and single-dataset operations: partitioned rewrites, counts, compaction, keyed
items."""
