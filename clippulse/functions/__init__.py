"""Column expressions that use only Spark built-ins and work in batch and streaming queries."""
