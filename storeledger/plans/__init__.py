"""Jobs: read the shop's tables from a folder, run reports, write tables."""
