"""Sales analytics on Spark: from raw point-of-sale events to a keyed sales table, KPIs and data quality scores."""

__version__ = "0.2.0"
