"""DataFrame transforms and aggregates, each taking and returning DataFrames."""
