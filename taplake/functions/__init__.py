"""Column expressions that use only built-in Spark functions, avoiding Python UDF overhead."""
