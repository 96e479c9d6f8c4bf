"""Data quality and configuration checks for assessing attribution reliability."""
