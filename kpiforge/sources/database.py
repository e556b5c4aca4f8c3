"""Parallel import of a table from an operational database over JDBC.

The read is split on a numeric key into contiguous ranges, one Spark task per range, so the
database serves several narrow index scans at once instead of one long one, and a lost task
re-reads only its own range. The key's bounds come from a one-row MIN/MAX query that the database
answers itself. The first range is open below and also takes the rows whose key is null, the last
is open above, so every row is read exactly once (repeated rows as often as they occur) whatever
the number of ranges and even if rows were added since the bounds were taken. Columns arrive with
the types the table is declared with (``customSchema``): money stays decimal(18,2), dates stay
dates and text is passed through byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.sources.schemas import DDL


def range_predicates(column: str, lower: int | None, upper: int | None, num_ranges: int) -> list[str]:
    """WHERE clauses that split ``column`` into at most ``num_ranges`` ranges covering every row.

    ``lower`` and ``upper`` are the key's smallest and largest values (None when the table has no
    non-null key). Ranges are never narrower than one key value, so a small span yields fewer ranges.
    """
    if lower is None or upper is None:
        return ["1 = 1"]
    span = upper - lower + 1
    count = max(1, min(num_ranges, span))
    cuts = [lower + (span * i) // count for i in range(1, count)]
    if not cuts:
        return ["1 = 1"]
    predicates = [f"({column} < {cuts[0]} OR {column} IS NULL)"]
    predicates += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    predicates.append(f"{column} >= {cuts[-1]}")
    return predicates


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """(min, max) of ``key`` in ``table``, computed by the database."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) key_bounds", properties=properties
    ).first()
    if bounds is None or bounds[0] is None:
        return None, None
    return int(bounds[0]), int(bounds[1])


def import_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_ranges: int,
    properties: dict | None = None,
    declared: str | None = None,
) -> DataFrame:
    """Read ``table`` from the database at ``url`` as ``num_ranges`` parallel range scans of ``key``.

    ``declared`` is the table's column DDL; by default the declared schema of the table of the same
    name is used when there is one. ``properties`` carries the driver class, user and password.
    """
    props = dict(properties or {})
    ddl = declared if declared is not None else DDL.get(table.lower())
    if ddl is not None:
        props.setdefault("customSchema", ddl)
    lower, upper = key_bounds(spark, url, table, key, {k: v for k, v in props.items() if k != "customSchema"})
    predicates = range_predicates(key, lower, upper, num_ranges)
    frame = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if ddl is None:
        return frame
    names = [field.split()[0] for field in ddl.split(",")]
    lowered = {c.lower(): c for c in frame.columns}
    return frame.select(*[frame[lowered[n.lower()]].alias(n) for n in names])


def import_transactions(
    spark: SparkSession, url: str, num_ranges: int, properties: dict | None = None
) -> DataFrame:
    """The banking transaction table, read in ``num_ranges`` ranges of ``transaccion_id``."""
    return import_in_ranges(spark, url, "transacciones", "transaccion_id", num_ranges, properties)
