"""A bronze, silver and gold warehouse for marketplace data, built on PySpark."""
