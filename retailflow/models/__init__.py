"""Models trained on event data. Features are built as DataFrames, and training uses MLlib."""
