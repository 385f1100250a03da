"""Machine learning models. Features are built with DataFrames as of a cutoff to prevent data leakage."""
