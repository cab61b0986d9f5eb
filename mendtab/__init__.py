"""mendtab: profile related tables, discover the rules they mostly obey, and repair them with Spark.

The library works on plain DataFrames. Discovery jobs return small rule tables (one row per
column or column pair); enforcement jobs take a DataFrame plus rules and return a DataFrame, so
Spark plans and runs every step.
"""

__version__ = "0.1.0"
