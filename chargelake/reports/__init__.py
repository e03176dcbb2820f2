"""Reports on the merged listings: cities, territories, operators, power and growth."""
