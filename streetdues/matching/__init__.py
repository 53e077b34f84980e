"""Reports on mismatches in street name, the only join key between the feeds."""
