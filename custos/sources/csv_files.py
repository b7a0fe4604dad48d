"""Review CSV files: delivered raw files in, governed exports out.

Reader and writer share one set of options so that every value survives a
round trip: NULL is an empty field, empty text is ``""``, quotes inside
values are doubled, leading and trailing spaces are kept, and timestamps are
written with microseconds in UTC. Values may hold line breaks, so files are
read with ``multiLine``; such a file is read by one task, and a delivery of
many files is still read in parallel, one file per task.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from custos.schema import RAW_HEADERS, stored_schema
from custos.sources.store import is_inside

CSV_OPTIONS: Mapping[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

def read_options() -> dict[str, str]:
    """Options that read back what the writer wrote.

    An unquoted empty field must stay NULL while a quoted one is empty text. The
    reader maps the first to ``nullValue`` and the second to ``emptyValue``; a new
    random token stands for NULL, so that no text in a file can equal it.
    """
    return {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "nullValue": uuid.uuid4().hex, "emptyValue": ""}


def raw_header_schema(headers: Sequence[str] = tuple(RAW_HEADERS)) -> StructType:
    """The fixed raw schema: one nullable string per header, never inferred."""
    return StructType([StructField(h, StringType(), True) for h in headers])


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The names in the first line of one CSV file, read without reading its data."""
    first = spark.read.text(path).limit(1).collect()
    return tuple(next(csv.reader([first[0][0]]), ())) if first else ()


def header_matches(spark: SparkSession, path: str, headers: Sequence[str] = tuple(RAW_HEADERS)) -> bool:
    """True when a file's header equals the expected names, in order, exactly."""
    return read_header(spark, path) == tuple(headers)


def list_files(spark: SparkSession, root: str) -> list[str]:
    """The data files below a folder, listed without reading them."""
    return sorted(spark.read.format("text").load(root).inputFiles())


def read_raw_csv(
    spark: SparkSession,
    paths: Sequence[str],
    base_path: str | None = None,
    headers: Mapping[str, str] = RAW_HEADERS,
) -> DataFrame:
    """Read headered raw review files with the fixed all-string schema.

    The header line of each file is skipped, not used to bind columns; check
    headers first with ``header_matches``. Columns get their stored names.
    Partition folders such as ``batch_id=7`` below ``base_path`` become columns.
    """
    reader = spark.read.options(**read_options()).schema(raw_header_schema(tuple(headers)))
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    df = reader.csv(list(paths))
    return df.withColumnsRenamed(dict(headers))


def write_mode(replace: bool) -> str:
    """Spark's save mode: replace an existing target only when asked to."""
    return "overwrite" if replace else "errorifexists"


def export_csv(
    df: DataFrame,
    target: str,
    single_file: bool = True,
    table_root: str | None = None,
    replace: bool = False,
) -> str:
    """Write rows as headered CSV into ``target``.

    ``single_file`` gathers all rows into one task and so one file; otherwise
    every task writes its own headered file. With ``replace`` the target
    folder is emptied first; without it an existing target is an error. A
    target inside the table's folder is refused: the CSV files would break
    reads of the table.
    """
    if table_root is not None and is_inside(target, table_root):
        raise ValueError(f"refusing to export into the table folder {table_root!r}")
    if table_root is not None and is_inside(table_root, target):
        raise ValueError(f"refusing to export over the folder {target!r}, which holds the table")
    out = df.repartition(1) if single_file else df
    out.write.mode(write_mode(replace)).options(**CSV_OPTIONS).csv(target)
    return target


def read_export(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """Read an export back with the writer's options and the stored types."""
    return spark.read.options(**read_options()).schema(schema or stored_schema()).csv(target)


def exported_files(spark: SparkSession, target: str) -> list[str]:
    """The CSV data files of an export folder."""
    return [f for f in list_files(spark, target) if f.endswith(".csv")]


def read_delivery(
    spark: SparkSession, root: str, manifest: DataFrame, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read delivered review files below ``root`` into raw review rows.

    Files lie in one folder per delivered file, ``batch_id=<id>``; the
    manifest (``batch_id``, ``received_at``, one row per file) adds the time
    each file arrived. ``paths`` restricts the read to accepted files.
    """
    files = list(paths) if paths is not None else [root]
    rows = read_raw_csv(spark, files, base_path=root)
    return rows.join(manifest.select("batch_id", "received_at"), "batch_id", "left").select(
        *RAW_HEADERS.values(), "batch_id", "received_at"
    )


def _place(path: str) -> tuple[str, str]:
    """Host or bucket, and path, of a file's address with or without a scheme."""
    scheme, found, rest = path.partition(":/")
    if not found or "/" in scheme:
        return "", path
    host, _, below = rest[1:].partition("/") if rest.startswith("/") else ("", "", rest)
    return host, f"/{below}"


def check_headers(
    spark: SparkSession,
    paths: Sequence[str],
    headers: Sequence[str] = tuple(RAW_HEADERS),
) -> dict[str, bool]:
    """Whether each file's header equals the expected names, in order, exactly.

    One job reads the first line of all files, however many they are.
    """
    if not paths:
        return {}
    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value",
    )
    first = lines.where("start = 0").groupBy("path").agg(F.min_by("value", "line").alias("header")).collect()
    found = {_place(unquote(r.path)): tuple(next(csv.reader([r.header]), ())) for r in first}
    found |= {("", path): names for (_, path), names in found.items() if ("", path) not in found}  # for paths without a scheme
    return {p: found.get(_place(p)) == tuple(headers) for p in paths}
