"""Query plans: each module builds the DataFrames of one area of the product."""
