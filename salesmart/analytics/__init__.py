"""Reports beyond the 18 marts: trends, rankings, breakdowns, estimates and record matching."""
