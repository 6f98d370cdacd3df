"""Remove every byte that lies in a string of 400 bytes occurring more than once.

Suffixes are sorted where their order can tell something.  Each window of 400
bytes has an anchor, the position of the least hash among the 16-byte strings
that start in its first 256 bytes; equal windows have equal anchors.  Windows
with the same anchor form a segment, and only segments whose bytes behind the
anchor occur elsewhere take part.

Their suffixes are sorted in runs, the runs are cut at common splitters,
exchanged front-coded, and merged with loser trees that keep track of common
prefixes.  The prefix that a suffix shares with its neighbours covers all
windows inside it.  What is left are windows at the borders of repeats, where the
other copy's segment begins elsewhere: those are compared by their hashes, first
in groups of 16 and then one by one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.repeats import each_text, pack, packed_texts, run_hashes, unpack
from quayside.llm.suffix_merge import front_code, merge_runs
from quayside.llm.tables import free_finished, materialize, read_table, stored

WINDOW = 400
REACH = 256
SEED = 16
CORE = WINDOW - REACH
GRID = 16
CHUNK = 1 << 21
RUN_BYTES = 32_000_000
RANGE_ROWS = 50_000

BYTE_UNITS = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _units(body: bytes) -> np.ndarray:
    return BYTE_UNITS[np.frombuffer(body, np.uint8)]


def segments(body: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First window, last window, anchor and hash behind the anchor of each segment, a part of the text at a time."""
    for offset in range(0, len(body) - WINDOW + 1, CHUNK):
        units = _units(body[offset:offset + CHUNK + WINDOW - 1])
        seeds = run_hashes(units, SEED)
        least = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while width < REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        anchors = (least[:len(units) - WINDOW + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        anchor = anchors[first]
        yield first + offset, last + offset, anchor + offset, run_hashes(units, CORE)[anchor]


def _core_rows(row: dict) -> list[tuple]:
    return [(core, np.full(len(core), row["doc_id"])) for _, _, _, core in segments(row["body"])]


def _suffix_rows(row: dict) -> list[tuple]:
    known = np.array(row["cores"], np.int64).view(np.uint64)
    out = []
    for first, last, anchor, core in segments(row["body"]):
        keep = np.isin(core, known)
        first, last, anchor = first[keep], last[keep], anchor[keep]
        texts = [row["body"][a:b + WINDOW] for a, b in zip(first.tolist(), last.tolist())]
        out.append((texts, np.full(len(first), row["doc_id"]), first, anchor - first))
    return out


RUN = "range int, shared array<int>, lengths array<int>, tails binary, owner array<int>, doc_id array<long>, start array<long>, anchor array<long>"


def _write_run(rows: list[tuple[bytes, int, int, int]], splitters: list[bytes]) -> Iterator[dict]:
    """One sorted run, cut at the splitters; equal suffixes share an entry and keep all their owners."""
    rows.sort()
    for number, part in groupby(rows, key=lambda row: bisect_right(splitters, row[0])):
        texts, owner, members = [], [], []
        for row in part:
            if not texts or texts[-1] != row[0]:
                texts.append(row[0])
            owner.append(len(texts) - 1)
            members.append(row[1:])
        shared, tails = front_code(texts)
        doc_id, start, anchor = zip(*members)
        yield {"range": number, "shared": shared, "lengths": list(map(len, tails)), "tails": pack(b"".join(tails)),
               "owner": owner, "doc_id": doc_id, "start": start, "anchor": anchor}


def _runs(splitters: list[bytes]):
    schema = pa.schema([("range", pa.int32()), ("shared", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int32())), ("tails", pa.binary()),
                        ("owner", pa.list_(pa.int32())), *((n, pa.list_(pa.int64())) for n in ("doc_id", "start", "anchor"))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            new = list(zip(*(batch.column(n).to_pylist() for n in ("suffix", "doc_id", "start", "anchor"))))
            rows += new
            size += batch.column("suffix").nbytes
            if size > RUN_BYTES:
                yield from (pa.RecordBatch.from_pylist([r], schema) for r in _write_run(rows, splitters))
                rows, size = [], 0
        yield from (pa.RecordBatch.from_pylist([r], schema) for r in _write_run(rows, splitters))

    return work


MERGED = "doc_id long, start long, anchor long, covered long, body binary"


def _merge_range(table: pa.Table) -> pa.Table:
    """Merge the runs of one range.

    ``covered`` is the number of windows from the suffix's first one on that a
    neighbour has too.  The suffix itself is returned (as ``body``) unless the
    next one begins with all of it.
    """
    parts = table.to_pylist()
    runs, owners = [], []
    for part in parts:
        tails, at, cut = unpack(part["tails"]), 0, []
        for length in part["lengths"]:
            cut.append(tails[at:at + length])
            at += length
        runs.append((part["shared"], cut))
        members: list[list[tuple]] = [[] for _ in cut]
        for owner, *member in zip(part["owner"], part["doc_id"], part["start"], part["anchor"]):
            members[owner].append(member)
        owners.append(members)
    out: list[tuple] = []

    def close(entry: tuple, shared_next: int) -> None:
        text, shared, run, index = entry
        members = owners[run][index]
        reach = len(text) if len(members) > 1 else max(shared, shared_next)
        for k, member in enumerate(members):
            alone = k == 0 and shared_next < len(text)
            out.append((*member, max(0, reach - WINDOW + 1), pack(text) if alone else None))

    before = None
    for entry in merge_runs(runs):
        if before:
            close(before, entry[1])
        before = entry
    if before:
        close(before, 0)
    kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("anchor", pa.int64()), ("covered", pa.int64()), ("body", pa.binary())]
    return pa.table([pa.array(c, k) for c, (_, k) in zip(zip(*out), kinds)], schema=pa.schema(kinds))


def sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Distributed merge sort of (suffix, doc_id, start, anchor); see ``_merge_range`` for the result.

    Splitters come from a sample of 20 suffixes a range, cut to 100 bytes; a
    range holds about 50,000 suffixes.
    """
    ranges = max(1, suffixes.count() // RANGE_ROWS)
    sample = suffixes.orderBy(F.xxhash64("doc_id", "start")).limit(20 * ranges).select(F.expr("substring(suffix, 1, 100) as cut")).collect()
    cuts = sorted(bytes(r.cut) for r in sample)
    splitters = sorted(set(cuts[20::20]))
    return suffixes.mapInArrow(_runs(splitters), RUN).groupBy("range").applyInArrow(_merge_range, MERGED)


def _group_rows(row: dict) -> list[tuple]:
    """For each 16 neighbouring windows of a segment, counted back from the anchor, a hash of the bytes all share."""
    hashes = run_hashes(_units(row["body"]), WINDOW - GRID + 1)
    last = len(row["body"]) - WINDOW
    groups = np.arange(max(0, row["anchor"] - last) // GRID, row["anchor"] // GRID + 1)
    found = hashes[row["anchor"] - GRID * groups]
    return [(found, np.full(len(groups), row["doc_id"]), np.full(len(groups), row["start"]), groups)]


def _border_rows(row: dict) -> list[tuple]:
    hashes = run_hashes(_units(row["body"]), WINDOW)
    at = np.flatnonzero(np.isin((row["anchor"] - np.arange(len(hashes))) // GRID, row["groups"]))
    return [(hashes[at], np.full(len(at), row["doc_id"]), at + row["start"])]


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose value in ``column`` occurs more than once."""
    often = materialize(rows.groupBy(column).agg(F.count("*").alias("n")).where("n > 1").select(column))
    return rows.join(often, column)


RUNS = "doc_id long, runs array<struct<start: long, windows: long>>"


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each document in order, with those united that touch or overlap."""
    for batch in batches:
        runs = batch.column("runs")
        start, windows = (a.to_numpy(zero_copy_only=False) for a in runs.flatten().flatten())
        row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
        start = start + (row << 32)  # one axis for all documents, each far from the next
        order = np.argsort(start, kind="stable")
        start, row, end = start[order], row[order], np.maximum.accumulate((start + windows)[order])
        first = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
        last = np.append(first[1:], len(start))[:len(first)] - 1
        united = pa.StructArray.from_arrays([pa.array(start[first] - (row[first] << 32)), pa.array(end[last] - start[first])], names=["start", "windows"])
        offsets = np.searchsorted(row[first], np.arange(len(runs) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, united)], names=["doc_id", "runs"])


def _kept_rows(row: dict) -> list[tuple]:
    size = len(row["body"])
    if row["copies"] is None or row["copies"] > 1:
        runs = [(0, size - WINDOW + 1)] if size >= WINDOW else []
    else:
        runs = [(r["start"], r["windows"]) for r in row["runs"] or []]
    if not runs:
        return [([row["doc_id"]], [size], [0], [0], [row["body"]])]
    change = np.zeros(size + 1, np.int64)
    for start, windows in runs:
        change[start] += 1
        change[start + windows + WINDOW - 1] -= 1
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(row["body"], np.uint8)[~gone].tobytes()
    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return [([row["doc_id"]], [size], [int(gone.sum())], [spans], [kept])]


def _repeated_runs(texts: DataFrame) -> DataFrame:
    """For each document the runs of windows that occur elsewhere: doc_id and ``runs``, an array of (start, windows)."""
    first = texts.where("copies is not null").select("doc_id", "body")
    cores = _repeated(each_text(first, _core_rows, "core long, doc_id long"), "core")
    cores = materialize(cores.groupBy("doc_id").agg(F.collect_set("core").alias("cores")))
    with stored(each_text(first.join(cores, "doc_id"), _suffix_rows, "suffix binary, doc_id long, start long, anchor long")) as suffixes:
        merged = materialize(sort_suffixes(suffixes))
    alone = merged.where("body is not null").select("doc_id", "start", "anchor", "body")
    groups = _repeated(each_text(alone, _group_rows, "hash long, doc_id long, start long, group long"), "hash")
    groups = materialize(groups.groupBy("doc_id", "start").agg(F.collect_list("group").alias("groups")))
    borders = _repeated(each_text(alone.join(groups, ["doc_id", "start"]), _border_rows, "hash long, doc_id long, start long"), "hash")
    runs = merged.where("covered > 0").selectExpr("doc_id", "start", "covered as windows").union(
        borders.selectExpr("doc_id", "start", "1L as windows"))
    return materialize(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs")).mapInArrow(_united, RUNS))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Texts without bytes covered by a repeated 400-byte string: doc_id, n_bytes, n_removed, n_spans, kept.

    A string counts as repeated if it starts anywhere else, in the same document
    too, and overlaps count; every occurrence goes.  Strings are judged on the
    input.  ``kept`` is binary, as a cut may fall inside a character.  Null and
    empty texts have no bytes.
    """
    texts = packed_texts(docs, lambda text: text.encode("utf-8"))
    runs = _repeated_runs(texts)
    free_finished(docs.sparkSession)
    return each_text(texts.join(runs, "doc_id", "left"), _kept_rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document, with a digest of what is kept."""
    kept = remove_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
