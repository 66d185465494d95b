"""pluvio: a PySpark medallion pipeline for daily weather observations.

Raw JSON Lines landed by ingestion runs are parsed into a typed bronze table,
reduced to the newest version of each location and day in silver, and
summarised in gold tables per location and per state and day.  Data checks,
reports, lineage audits, incremental maintenance and streaming variants are
built from the same DataFrame operators.
"""

__all__ = ["schemas"]
