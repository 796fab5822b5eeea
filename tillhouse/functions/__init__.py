"""Column expressions using only built-in Spark functions. Results do not depend on ANSI mode."""
