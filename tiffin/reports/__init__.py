"""Reports and audits. Each takes DataFrames, so it works on both stored tables and views over the sources."""
