"""Loading the raw tables by name with declared schemas.

Each table is one lazy reader; nothing is read until an action runs, so a
query that needs two columns of one table scans only those columns.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns by name and keep unknown ones as they are.

    Text read from CSV becomes typed values; a column already of the right
    type is left alone, which keeps Parquet filters and pruning intact.
    Malformed text raises under ANSI mode instead of turning into null.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    declared = set()
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            continue
        declared.add(name)
        current = df.schema[name].dataType
        col = F.col(f"`{name}`")
        if current != field.dataType:
            if isinstance(field.dataType, T.TimestampNTZType) and isinstance(current, T.StringType):
                col = F.to_timestamp_ntz(col)
            else:
                col = col.cast(field.dataType)
        out.append(col.alias(field.name))
    out.extend(F.col(f"`{c}`") for c in df.columns if c not in declared)
    return df.select(*out)


def _read_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """All files under ``path`` as text columns: one scan for each column order among them."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
              .option("mode", "FAILFAST").option("enforceSchema", False))
    files = reader.csv(path).inputFiles() or [path]
    # Only the first line of each file is read here.
    with ThreadPoolExecutor(max_workers=8) as pool:
        schemas = list(pool.map(lambda f: spark.read.option("header", True).option("escape", '"').csv(f).schema, files))
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, schema in zip(files, schemas):
        if schema.names:
            alike.setdefault(tuple(schema.names), []).append(file)
    scans = [reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in names])).csv(own)
             for names, own in alike.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans) if scans else reader.csv(path)


def read_table(spark: SparkSession, path: str, name: str | None = None, fmt: str = "parquet",
               null_tokens: Iterable[str] = ()) -> DataFrame:
    """Read one table and bind its declared schema when ``name`` has one.

    CSV is read as text with doubled quotes unescaped. Each file has a header,
    by which its columns are matched: files of one folder may order them
    differently. ``null_tokens`` lists extra spellings of a missing value such
    as ``NA``. Quoted line breaks are allowed in reviews and unnamed tables,
    which are then read file by file; other tables are split across tasks.
    """
    if fmt == "csv":
        df = _read_csv(spark, path, multi_line=name not in SCHEMAS or name == "reviews")
        tokens = list(null_tokens)
        if tokens:
            df = df.select(*[
                F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
                for c in df.columns
            ])
    else:
        df = spark.read.format(fmt).load(path)
    schema = SCHEMAS.get(name) if name else None
    return bind_schema(df, schema) if schema is not None else df


class Catalog(Mapping[str, DataFrame]):
    """Named raw tables of one data folder; missing tables are skipped."""

    def __init__(self, tables: dict[str, DataFrame], missing: list[str] | None = None):
        self._tables = dict(tables)
        self.missing = list(missing or [])

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def load_catalog(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None,
                 fmt: str = "parquet", paths: Mapping[str, str] | None = None,
                 null_tokens: Iterable[str] = ()) -> Catalog:
    """Open ``{data_dir}/{name}.{fmt}`` for each name; absent files are reported and skipped.

    ``paths`` maps a table name to its own file name under ``data_dir`` (or
    an absolute path) when files are not named after their tables.
    """
    tables: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names or SCHEMAS:
        path = table_path(data_dir, name, fmt)
        if paths and name in paths:
            given = paths[name]
            path = given if "/" in given else f"{data_dir.rstrip('/')}/{given}"
        try:
            tables[name] = read_table(spark, path, name, fmt, null_tokens)
        except AnalysisException as err:
            if getattr(err, "getCondition", lambda: None)() != "PATH_NOT_FOUND" and "PATH_NOT_FOUND" not in str(err):
                raise
            log.warning("table %s not found under %s; skipped", name, data_dir)
            missing.append(name)
    return Catalog(tables, missing)
