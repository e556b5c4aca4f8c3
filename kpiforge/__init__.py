"""kpiforge: Spark jobs for subscriber segmentation, retail banking and field rollout reporting.

Every operator is a function from DataFrames to a DataFrame built from Spark's own expressions,
so Catalyst prunes columns, pushes filters into the Parquet scan and plans the shuffles.
Each domain package also has a ``jobs`` module whose functions take ``(spark, tables_dir)``:
they load the named Parquet tables from ``tables_dir`` and run one report.
"""

__version__ = "0.1.0"
