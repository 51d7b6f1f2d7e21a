"""Jobs that load each warehouse layer and record their results."""
