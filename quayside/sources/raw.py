"""The RAW layer: delivered files kept as they arrived.

Layout: ``<raw_root>/<entity folder>/ingest_date=YYYY-MM-DD/<file name>``.
A delivery too large for one file may be split into
``<file stem>-part-NNNNN.csv`` files, each with its own header line.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.sinks.tables import PENDING, RETIRED, swap_in
from quayside.sources.csv_strict import WRITE_OPTIONS, read_csv_strict
from quayside.specs import BATCH_COLUMN, LANDED, TableSpec

LAYOUTS = "_layouts"
_DATE_DIR = re.compile(r"^ingest_date=(\d{4}-\d{2}-\d{2})$")


class MissingDelivery(FileNotFoundError):
    """No file of an entity was delivered for a date."""


@dataclass(frozen=True)
class Delivery:
    """The files of one entity for one date."""

    spec: TableSpec
    day: date
    files: tuple[fs.FileInfo, ...]

    @property
    def paths(self) -> list[str]:
        return [f.path for f in self.files]

    @property
    def bytes(self) -> int:
        return sum(f.length for f in self.files)

    def fingerprint(self) -> str:
        """Changes whenever a file of the delivery is replaced."""
        return ";".join(f"{f.name}:{f.length}:{f.modified}" for f in self.files)


def entity_root(raw_root: str, spec: TableSpec) -> str:
    """RAW folder of one entity."""
    return fs.join(raw_root, spec.folder)


def date_dir(raw_root: str, spec: TableSpec, day: date | str) -> str:
    """RAW folder of one entity's delivery for one date."""
    return fs.join(entity_root(raw_root, spec), f"{BATCH_COLUMN}={day}")


def is_delivery_file(spec: TableSpec, name: str) -> bool:
    """True for the expected file name or one of its split parts."""
    if name == spec.file_name:
        return True
    return bool(re.fullmatch(re.escape(spec.file_stem) + r"-part-\d+\.csv", name))


def delivered_dates(spark: SparkSession, raw_root: str, spec: TableSpec) -> list[date]:
    """Dates with a folder for the entity, ascending."""
    out = []
    for entry in fs.list_dir(spark, entity_root(raw_root, spec)):
        m = _DATE_DIR.match(entry.name)
        if entry.is_dir and m:
            out.append(date.fromisoformat(m.group(1)))
    return sorted(out)


def find_delivery(spark: SparkSession, raw_root: str, spec: TableSpec, day: date | str) -> Delivery:
    """The delivered files of one entity for one date (none when nothing arrived)."""
    return Delivery(spec, date.fromisoformat(str(day)), tuple(delivery_files(spark, date_dir(raw_root, spec, day), spec)))


def _layout_path(raw_root: str, delivery: Delivery) -> str:
    return fs.join(entity_root(raw_root, delivery.spec), LAYOUTS, f"{BATCH_COLUMN}={delivery.day}.json")


def note_layout(spark: SparkSession, raw_root: str, delivery: Delivery, one_line_records: bool) -> None:
    """Remember beside a delivery whether each of its lines is a record, which saves readers a search for it."""
    note = {"fingerprint": delivery.fingerprint(), "one_line_records": one_line_records}
    fs.write_text(spark, _layout_path(raw_root, delivery), json.dumps(note))


def has_one_line_records(spark: SparkSession, raw_root: str, delivery: Delivery) -> bool | None:
    """What was noted for these very files; None if nothing was, or if a file has been replaced since."""
    text = fs.read_text(spark, _layout_path(raw_root, delivery))
    note = json.loads(text) if text else {}
    return note["one_line_records"] if note.get("fingerprint") == delivery.fingerprint() else None


def delivery_files(spark: SparkSession, folder: str, spec: TableSpec) -> list[fs.FileInfo]:
    """The expected file of an entity in a folder or, without it, the parts it was split into."""
    files = [f for f in fs.list_dir(spark, folder) if not f.is_dir and is_delivery_file(spec, f.name)]
    return [f for f in files if f.name == spec.file_name] or files


def scan_raw_batch(spark: SparkSession, raw_root: str, spec: TableSpec, day: date | str) -> DataFrame:
    """Typed rows of one entity's delivery for one date; a missing file is an error."""
    delivery = find_delivery(spark, raw_root, spec, day)
    if not delivery.files:
        raise MissingDelivery(f"no {spec.file_name} delivered for {day} under {entity_root(raw_root, spec)}")
    return read_csv_strict(spark, delivery.paths, spec, base_path=entity_root(raw_root, spec))


def write_delivery(spark: SparkSession, rows: DataFrame, folder: str, file_name: str) -> int:
    """Write text rows as the CSV delivery ``folder/file_name``, replacing an earlier one.

    The file is written aside and swapped in whole, so a reader sees the old
    delivery or the new one.  One output partition becomes ``file_name``;
    several become ``<stem>-part-NNNNN.csv`` files.  Returns the rows written.
    """
    parent, leaf = folder.rstrip("/").rsplit("/", 1)
    token = fs.new_token()
    pending = fs.join(parent, PENDING, f"{leaf}-{token}")
    obs = Observation(f"delivery_rows_{token}")
    try:
        counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(pending)
        parts = sorted((f for f in fs.list_dir(spark, pending) if f.name.startswith("part-") and f.name.endswith(".csv")),
                       key=lambda f: f.name)
        stem = file_name[:-4] if file_name.endswith(".csv") else file_name
        names = [file_name] if len(parts) == 1 else [f"{stem}-part-{i:05d}.csv" for i in range(len(parts))]
        for part, name in zip(parts, names):
            fs.rename(spark, part.path, fs.join(pending, name))
        for leftover in fs.list_dir(spark, pending):
            if leftover.name not in names:
                fs.delete_own(spark, leftover.path)
        swap_in(spark, pending, folder, fs.join(parent, RETIRED, f"{leaf}-{token}"))
    except Exception:
        fs.delete_own(spark, pending)
        raise
    return int(obs.get.get("rows", 0) or 0)


def as_delivery_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Render typed rows as the text fields of a delivery file, in file order.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss[.ffffff]``, dates as
    ``yyyy-MM-dd`` and decimals with their declared scale.
    """
    out = []
    for c, t in spec.columns:
        col = F.col(c)
        if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
            frac = F.date_format(col, "SSSSSS")
            text = F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))
        elif isinstance(t, T.DateType):
            text = F.date_format(col, "yyyy-MM-dd")
        else:
            text = col.cast("string")
        out.append(text.alias(c))
    return df.select(*out)


def batch_manifest(spark: SparkSession, raw_root: str, specs: tuple[TableSpec, ...] = LANDED) -> DataFrame:
    """For every date found in RAW and every expected entity: is its file there, and its size.

    Dates are those of any ``ingest_date=`` folder under any entity.  File
    sizes come from a ``binaryFile`` listing that never reads file contents.
    """
    schema = T.StructType([T.StructField("entity", T.StringType()), T.StructField("ingest_date", T.DateType())])
    dates = sorted({d for s in specs for d in delivered_dates(spark, raw_root, s)})
    if not dates:
        return spark.createDataFrame([], schema).select(
            "entity", "ingest_date", F.lit(False).alias("present"), F.lit(None).cast("long").alias("bytes"))
    date_frame = spark.createDataFrame([(d,) for d in dates], "ingest_date date")
    grid = date_frame.select(F.explode(F.array(*[F.lit(s.folder) for s in specs])).alias("entity"), "ingest_date")
    pattern = r"/([^/]+)/ingest_date=(\d{4}-\d{2}-\d{2})/([^/]+)$"
    listings = []
    for s in specs:
        root = entity_root(raw_root, s)
        if not fs.exists(spark, root):
            continue
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
                 .select("path", "length"))
        listings.append(files)
    if not listings:
        found = spark.createDataFrame([], "entity string, ingest_date date, bytes long")
    else:
        files = reduce(DataFrame.unionByName, listings)
        parsed = files.select(
            F.regexp_extract("path", pattern, 1).alias("entity"),
            F.regexp_extract("path", pattern, 2).alias("day"),
            F.regexp_extract("path", pattern, 3).alias("file"),
            "length",
        )
        wanted = None
        for s in specs:
            cond = (F.col("entity") == s.folder) & (
                (F.col("file") == s.file_name)
                | F.col("file").rlike("^" + re.escape(s.file_stem) + r"-part-\d+\.csv$"))
            wanted = cond if wanted is None else wanted | cond
        found = (parsed.where(wanted)
                 .groupBy("entity", F.col("day").cast("date").alias("ingest_date"))
                 .agg(F.coalesce(F.sum(F.when(~F.col("file").rlike(r"-part-\d+\.csv$"), F.col("length"))), F.sum("length"))
                      .cast("long").alias("bytes")))
    joined = grid.join(found, ["entity", "ingest_date"], "left")
    return joined.select("entity", "ingest_date", F.col("bytes").isNotNull().alias("present"), "bytes")
