"""Column expressions using built-in Spark functions. Arguments are column names or SQL."""
