"""DataFrame transformations used to compose jobs. They take and return DataFrames and do not handle storage paths."""
