"""The stored ledger: four Parquet tables in one folder.

A job that changes tables writes only what is new to a new folder, together
with a list of the parts that make up each table: the parts it wrote and
those of the ledger it started from.  Nothing that exists is touched.  Every
such folder is therefore a whole ledger, which the next job can read like the
first one, and adding a few rows writes a few rows.

Rows change by file: a part's entry in the list names the files that no
longer count, because a later part holds their rows as they are now.  Many
small parts are merged by ``compact``, which can also store the entries by
month, so that reports on a date range read the months they need.
"""

from __future__ import annotations

from datetime import date
from typing import Iterable, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.periods import period_of
from tallyspark.schema import SCHEMAS, Ledger

# File names of the four tables inside a ledger folder.
TABLE_FILES = {
    "accounts": "ledger_accounts.parquet",
    "categories": "ledger_categories.parquet",
    "transactions": "ledger_entries.parquet",
    "budgets": "ledger_budgets.parquet",
}
# The list of the tables' parts in a folder that a job wrote.
TABLE_LIST = "ledger_tables.parquet"
_LIST_SCHEMA = "name string, path string, by_month boolean, without array<string>"


class Part(NamedTuple):
    """A Parquet path with rows of a table, stored by month or not, and its files that no longer count."""

    path: str
    by_month: bool = False
    without: frozenset[str] = frozenset()


def _file() -> Column:
    """Folder and name of the file that a row comes from: they tell a part's files apart, wherever the ledger lies."""
    return F.substring_index("_metadata.file_path", "/", -2)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A Parquet table, or None where nothing is stored."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def ledger_parts(spark: SparkSession, folder: str) -> dict[str, list[Part]]:
    """The parts of each table by a folder's list; empty where the folder has none."""
    listed = read_if_present(spark, f"{folder}/{TABLE_LIST}", _LIST_SCHEMA)
    parts: dict[str, list[Part]] = {}
    for row in listed.collect() if listed is not None else []:
        path = row["path"] if "/" in row["path"] else f"{folder}/{row['path']}"
        parts.setdefault(row["name"], []).append(Part(path, bool(row["by_month"]), frozenset(row["without"] or ())))
    return parts


def _scan(spark: SparkSession, table: str, parts: list[Part], dates: tuple[date | None, date | None] = (None, None),
          keep: Column | None = None, extra: tuple[Column, ...] = ()) -> DataFrame:
    """The rows of some parts; ``keep`` picks files, and ``extra`` adds columns that may use ``_metadata``.

    All parts without months are one scan.  Parts stored by month leave out
    the months outside ``dates`` if both are given.
    """
    schema = SCHEMAS[table]
    plain = [part for part in parts if not part.by_month]
    frames = []
    for group in ([plain] if plain else []) + [[part] for part in parts if part.by_month]:
        by_month = group[0].by_month
        stored = T.StructType([*schema.fields, T.StructField("month", T.StringType())]) if by_month else schema
        try:
            rows = spark.read.schema(stored).parquet(*[part.path for part in group])
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                raise FileNotFoundError(f"the ledger needs {', '.join(p.path for p in group)}, not all of which exist") from err
            raise
        if by_month and None not in dates:
            rows = rows.where(F.col("month").between(*[d.strftime("%Y-%m") for d in dates]))
        gone = set().union(*(part.without for part in group))
        if gone:
            rows = rows.where(~_file().isin(sorted(gone)))
        if keep is not None:
            rows = rows.where(keep)
        frames.append(rows.select(*schema.fieldNames(), *extra))
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def _read(spark: SparkSession, folder: str, table: str, listed: dict[str, list[Part]],
          dates: tuple[date | None, date | None] = (None, None)) -> DataFrame:
    if table in listed:
        return _scan(spark, table, listed[table], dates)
    found = read_if_present(spark, f"{folder}/{TABLE_FILES[table]}", SCHEMAS[table])
    return spark.createDataFrame([], SCHEMAS[table]) if found is None else found


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One ledger table, read with its explicit schema (no inference).

    A table that the folder neither lists nor holds reads as zero rows with
    all its columns.  A listed part that is gone raises.
    """
    folder = folder.rstrip("/")
    return _read(spark, folder, table, ledger_parts(spark, folder))


def read_ledger(spark: SparkSession, folder: str, start: date | None = None, end: date | None = None) -> Ledger:
    """The four tables.

    With ``start`` and ``end``, entries stored by month outside that range are
    not read; the others come whole, so a report still filters by date.
    """
    folder = folder.rstrip("/")
    listed = ledger_parts(spark, folder)
    return Ledger(**{name: _read(spark, folder, name, listed, (start, end) if name == "transactions" else (None, None))
                     for name in TABLE_FILES})


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A request or exchange table stored as ``<name>.parquet`` beside the ledger."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _parts_of(spark: SparkSession, folder: str, table: str, listed: dict[str, list[Part]]) -> list[Part]:
    """A table's parts, for a folder with a list or without; none where nothing is stored."""
    path = f"{folder}/{TABLE_FILES[table]}"
    if table in listed:
        return listed[table]
    return [] if read_if_present(spark, path, SCHEMAS[table]) is None else [Part(path)]


def files_holding(spark: SparkSession, folder: str, table: str, keys: DataFrame, key: str) -> list[str]:
    """The files of a table with a row whose ``key`` is among ``keys`` (a frame with that one column).

    Reads that column only.  The answer is a list of files, never of rows.
    """
    folder = folder.rstrip("/")
    parts = _parts_of(spark, folder, table, ledger_parts(spark, folder))
    if not parts:
        return []
    rows = _scan(spark, table, parts, extra=(_file().alias("_file"),)).select(key, "_file")
    held = rows.groupBy(key, "_file").count()  # few rows a file and key, however many entries share a key
    return [r["_file"] for r in held.join(keys, held[key].eqNullSafe(keys[key]), "left_semi").select("_file").distinct().collect()]


def rows_of_files(spark: SparkSession, folder: str, table: str, files: Iterable[str]) -> DataFrame:
    """The rows that some files of a table hold; the other files are not read."""
    folder = folder.rstrip("/")
    parts = _parts_of(spark, folder, table, ledger_parts(spark, folder))
    if not parts or not files:
        return spark.createDataFrame([], SCHEMAS[table])
    return _scan(spark, table, parts, keep=_file().isin(sorted(files)))


def write_next(spark: SparkSession, out: str, base: str, added: dict[str, DataFrame] | None = None,
               instead_of: dict[str, list[str]] | None = None, **changed: DataFrame) -> Ledger:
    """Write what changed to the new folder ``out`` and return the whole ledger from there.

    ``changed`` tables replace those of the ledger in ``base``.  ``added`` rows
    join the table that is there; ``instead_of`` names files of it whose rows
    they replace.  The list of parts is written last, so a folder with a list
    is complete.
    """
    out, base, added, instead_of = out.rstrip("/"), base.rstrip("/"), added or {}, instead_of or {}
    for name, rows in {**changed, **added}.items():
        (write_entries if name == "transactions" else write_parquet)(rows, f"{out}/{TABLE_FILES[name]}")
    listed = ledger_parts(spark, base)
    parts = []
    for name, file in TABLE_FILES.items():
        kept = [] if name in changed else _parts_of(spark, base, name, listed)
        gone = frozenset(instead_of.get(name, ()))
        parts += [(name, part.path, part.by_month, sorted(part.without | gone)) for part in kept]
        if name in changed or name in added:
            parts.append((name, file, False, []))
        elif not kept:
            write_parquet(spark.createDataFrame([], SCHEMAS[name]), f"{out}/{file}")
            parts.append((name, file, False, []))
    return _finish(spark, out, parts)


def _finish(spark: SparkSession, out: str, parts: list[tuple]) -> Ledger:
    spark.createDataFrame(parts, _LIST_SCHEMA).coalesce(1).write.parquet(f"{out}/{TABLE_LIST}")
    return read_ledger(spark, out)


def compact(spark: SparkSession, out: str, base: str, by_month: bool = False) -> Ledger:
    """Write the ledger of ``base`` anew to ``out``, each table in as few files as its size allows.

    ``base`` stays as it is.  With ``by_month`` the entries get a folder per
    month, for ledgers whose months fill files of their own.  Spark merges
    small pieces of a table and splits large ones, a busy month included.
    """
    out, ledger, parts = out.rstrip("/"), read_ledger(spark, base), []
    for name, file in TABLE_FILES.items():
        rows, by = ledger.table(name), by_month and name == "transactions"
        if by:
            rows = rows.withColumn("month", period_of(F.col("date"))).hint("rebalance", "month").sortWithinPartitions("month", "date")
            rows.write.partitionBy("month").parquet(f"{out}/{file}")
        else:
            rows = rows.hint("rebalance")
            (write_entries if name == "transactions" else write_parquet)(rows, f"{out}/{file}")
        parts.append((name, file, by, []))
    return _finish(spark, out, parts)


def changed_entries(spark: SparkSession, before: str, after: str) -> tuple[DataFrame, DataFrame]:
    """Entries that one ledger holds and a later one derived from it does not, and the reverse.

    Found from the two lists, file by file: files that both count are not read.
    Rows that a rewritten file left as they were appear on both sides.
    """
    old, new = ({part.path: part for part in _parts_of(spark, folder, "transactions", ledger_parts(spark, folder))}
                for folder in (before.rstrip("/"), after.rstrip("/")))

    def only(these: dict[str, Part], those: dict[str, Part]) -> DataFrame:
        rows = spark.createDataFrame([], SCHEMAS["transactions"])
        for path, part in these.items():
            if path not in those:
                rows = rows.unionByName(_scan(spark, "transactions", [part]))
            elif those[path].without - part.without:
                rows = rows.unionByName(_scan(spark, "transactions", [part], keep=_file().isin(sorted(those[path].without - part.without))))
        return rows

    return only(old, new), only(new, old)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new Parquet path and return it read back.

    Reading back cuts the lineage: later steps depend on the written files,
    not on the plan that produced them, and a lost executor costs no recompute.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_entries(df: DataFrame, path: str) -> DataFrame:
    """Write an entries table, rows sorted by date within each file, and return it read back.

    The sort is local to each task (no shuffle).  It clusters dates inside
    each file, so the min/max statistics of Parquet row groups let
    date-range reports skip most of a large table.
    """
    return write_parquet(df.sortWithinPartitions("date"), path)
