"""Column expressions that use only Spark SQL built-ins and ignore the session time zone."""
