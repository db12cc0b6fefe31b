"""Column expressions that use only Spark built-ins and return the same values with ANSI mode on or off."""
