"""Reports on lines, facts and rates, whether they come from extracts or from a warehouse."""
