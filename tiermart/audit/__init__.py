"""Reports over the load history: runs, delivered files, lineage and check results."""
