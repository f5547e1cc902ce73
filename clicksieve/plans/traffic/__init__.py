"""Reports on traffic sources and install attribution."""
