"""Fleet-wide comparisons: rankings, distributions, capacity headroom and server similarity."""
