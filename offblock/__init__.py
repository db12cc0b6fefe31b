"""Flight punctuality analytics on Spark, from raw departure exports to KPIs."""

__version__ = "0.2.0"
