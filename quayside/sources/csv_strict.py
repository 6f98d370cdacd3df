"""Strict CSV reading of delivered files.

Fields bind by position (the header line is skipped, its names ignored), are
read as text and cast to the declared types.  Options that keep text exact:

* ``escape='"'``: a doubled quote inside a quoted field is one quote, and a
  backslash is ordinary text (Spark's default escape is the backslash);
* quoted fields may contain LF and CR-LF line breaks;
* ``nullValue`` set to a long random text made for each read, so an empty
  unquoted field is null while every delivered text stays as it is;
* no whitespace trimming; ``FAILFAST`` so a line with too few or too many
  fields fails the read.

Parsing validates only the columns a query requires, so the frame returned
here carries a filter over every column: whatever is selected later, every
field of every line is parsed and checked.

Large files are read by many tasks.  Where no quoted field spans lines, Spark's
reader splits the file by itself.  Otherwise the lines are read in parallel and
numbered by the quotes before them: a line with an odd number of quotes opens
or closes a field that spans lines, so the lines from one such line to the next
are put together again before they are parsed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.functions.casts import BAD_VALUE, invalid_text, strict_cast
from quayside.specs import BATCH_COLUMN, TableSpec

READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def line_separator(spark: SparkSession, path: str) -> str:
    """The record separator of a delivered file, judged from its first line.

    Setting it explicitly keeps line breaks inside quoted fields exactly as
    delivered (with detection left to the parser, CR-LF inside quotes would be
    rewritten as LF in a CR-LF file).
    """
    limit = 1 << 16
    head = fs.read_head(spark, path, limit)
    while (cut := head.find(b"\n")) < 0 and len(head) == limit:
        limit *= 4
        head = fs.read_head(spark, path, limit)
    return "\r\n" if cut > 0 and head[cut - 1:cut] == b"\r" else "\n"


def _lines(spark: SparkSession, paths: list[str], separator: str, base_path: str | None) -> DataFrame:
    """Lines of files with their place (file, block of the file, order in the block) and whether their quotes are odd."""
    reader = spark.read.option("lineSep", separator)
    if base_path:
        reader = reader.option("basePath", base_path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return reader.text(paths).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"), (quotes % 2).alias("_odd"))


def spans_lines(lines: DataFrame) -> bool:
    """Whether some record spans lines; also for lines of spaces, which are malformed records that Spark's reader would skip."""
    special = (F.col("_odd") == 1) | F.col("value").rlike(r"\A[\x00-\x20]+\z")
    return bool(lines.agg(F.bool_or(special)).first()[0])


def _records(lines: DataFrame, separator: str, strict: bool) -> DataFrame:
    """Records of files (column ``value``, header left out) whose quoted fields may span lines.

    Each block's lines are ordered by one task; only the number of odd lines per
    block is carried from block to block.  Lines after a quote that is never
    closed fail the read when ``strict`` and count one by one otherwise.
    """
    place = ["_file", "_block"]
    others = [c for c in lines.columns if not c.startswith("_") and c != "value"]
    file = Window.partitionBy("_file")
    earlier = file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(place).agg(F.sum("_odd").alias("odds")).select(
        *place, F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("odds").over(file).alias("_all"))
    block = Window.partitionBy(place).orderBy("_line")
    before = F.sum("_odd").over(block.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_odd")
    lines = (lines.join(blocks, place)
             .withColumn("_before", F.col("_earlier") + before)
             .withColumn("_header", (F.col("_block") == 0) & (F.row_number().over(block) == 1))
             .withColumn("_record", F.expr("_before div 2")))
    spans = (F.col("_odd") == 1) | (F.col("_before") % 2 == 1)
    closed = F.col("_record") < F.expr("_all div 2")
    text = F.col("value")
    if strict:
        text = F.when(spans, F.raise_error(F.lit(f"{BAD_VALUE}: a quoted field is never closed"))).otherwise(text)
    single = lines.where(~(spans & closed) & ~F.col("_header") & (F.col("value") != "")).select(*others, text.alias("value"))
    joined = lines.where(spans & closed).groupBy("_file", "_record", *others).agg(
        F.array_sort(F.collect_list(F.struct("_block", "_line", "value"))).alias("parts"),
        F.bool_or("_header").alias("_header"))
    joined = joined.where(~F.col("_header")).select(*others, F.array_join("parts.value", separator).alias("value"))
    return single.unionByName(joined)


def read_csv_text(spark: SparkSession, paths: list[str] | str, spec: TableSpec,
                  base_path: str | None = None, mode: str = "FAILFAST", malformed: str | None = None,
                  one_line_records: bool | None = None, only_count: bool = False) -> DataFrame:
    """Read delivered files as text columns named by the spec (by position).

    Files are grouped by their record separator and each group is read with
    it; the groups are combined with a union.  ``malformed`` names a further
    column for the whole text of each malformed record (in mode PERMISSIVE).
    ``one_line_records`` tells whether every line is a record, where the caller
    knows; otherwise the files are searched for fields that span lines.
    With ``only_count`` the rows are good for counting alone: where lines have to
    be put together, only the first character of each, which tells empty ones, is shuffled.
    """
    schema = spec.text_schema()
    if malformed:
        schema = schema.add(malformed, T.StringType())
    paths = paths if isinstance(paths, list) else [paths]
    if len(paths) > 1:
        # first bytes of many files: concurrent metadata-sized reads
        with ThreadPoolExecutor(max_workers=min(32, len(paths))) as pool:
            separators = list(pool.map(lambda p: line_separator(spark, p), paths))
    else:
        separators = [line_separator(spark, p) for p in paths]
    groups: dict[str, list[str]] = {}
    for p, sep in zip(paths, separators):
        groups.setdefault(sep, []).append(p)
    frames = []
    for sep, group in sorted(groups.items()) or [("\n", paths)]:
        options = READ_OPTIONS | {"nullValue": f"null-{uuid.uuid4().hex}", "mode": mode, "lineSep": sep}
        if malformed:
            options["columnNameOfCorruptRecord"] = malformed
        lines = _lines(spark, group, sep, base_path)
        if spans_lines(lines) if one_line_records is None else not one_line_records:
            if only_count:
                lines = lines.withColumn("value", F.left("value", F.lit(1)))
            records = _records(lines, sep, mode == "FAILFAST")
            fields = F.from_csv("value", schema.simpleString(), options)
            # as a generator, so that each record is parsed once whatever reads its fields
            parsed = records.select(F.inline(F.array(fields)), *[c for c in records.columns if c != "value"], "value")
            if malformed:  # the parser accepts a quote that is never closed
                odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
                parsed = parsed.withColumn(malformed, F.coalesce(malformed, F.when(odd, F.col("value"))))
            frames.append(parsed.drop("value"))
        else:
            reader = spark.read.schema(schema).options(**options)
            if base_path:
                reader = reader.option("basePath", base_path)
            frames.append(reader.csv(group))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _all_parsed(spec: TableSpec) -> Column:
    """A predicate true on every valid row that depends on every field.

    Typed fields raise on unparsable text; text fields are touched through
    their length.  The optimizer cannot fold it away, so every field of every
    line is parsed and validated whatever columns a query selects later.
    """
    parts = []
    for c, t in spec.columns:
        col = F.col(c)
        if isinstance(t, T.StringType):
            parts.append(F.length(col).isNull() | (F.length(col) >= 0))
        else:
            message = F.concat(F.lit(f"{BAD_VALUE}: column {c} cannot hold "), col)
            parts.append(F.when(invalid_text(col, t), F.raise_error(message)).otherwise(F.lit(True)))
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def read_csv_strict(spark: SparkSession, paths: list[str] | str, spec: TableSpec,
                    base_path: str | None = None, writes_all: bool = False, one_line_records: bool | None = None) -> DataFrame:
    """Typed rows of delivered CSV files; any malformed line fails the read.

    ``writes_all`` saves the filter that checks every field, for callers that
    store every column and so check them anyway.  ``one_line_records`` is that
    of ``read_csv_text``.

    With ``base_path`` pointing at the entity folder, ``ingest_date`` is taken
    from the ``ingest_date=YYYY-MM-DD`` folder of each file.
    """
    text = read_csv_text(spark, paths, spec, base_path, one_line_records=one_line_records)
    typed = [strict_cast(F.col(c), t, c).alias(c) for c, t in spec.columns]
    extra = [F.col(BATCH_COLUMN).cast("date").alias(BATCH_COLUMN)] if BATCH_COLUMN in text.columns else []
    return (text if writes_all else text.where(_all_parsed(spec))).select(*typed, *extra)
