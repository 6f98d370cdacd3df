"""A Merkle manifest of a dataset: one digest for all rows and a proof for each.

Every row's digest is a leaf.  The leaves of a group, ordered by key, form a
binary tree: two neighbours become the digest of both, a last one without a
neighbour the digest of itself, until one node is left.  The groups' roots,
ordered by group, form one more tree, whose root stands for the dataset.

The trees are stored as node rows with a link to the parent row.  A row spans
eight binary levels and holds the siblings of all eight, so a billion leaves
need four rows from leaf to root instead of thirty.  A recursive query climbs
from every leaf along these links, appends the siblings and folds a claimed
digest with them.  The claim is genuine if the climb ends in the known root.

Digests are hashed as lowercase hex text, as the tools that check them do, but
stored and shuffled as 32 bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import materialize, read_table

LEVELS = 8  # binary levels that one stored node row spans
SPAN = 2 ** LEVELS

DIGEST = "unhex(sha2(concat({}), 256))"  # of texts in hex

#: All levels above up to SPAN neighbouring nodes, these included, as arrays of digests.
BLOCK_LEVELS = f"""
aggregate(filter(sequence(1, {LEVELS}), n -> n <= height), array(nodes.hash), (levels, n) -> concat(levels, array(
    transform(sequence(0, (size(element_at(levels, -1)) - 1) div 2), i -> {DIGEST.format(
        "lower(hex(element_at(levels, -1)[2 * i])), coalesce(lower(hex(get(element_at(levels, -1), 2 * i + 1))), '')")}))))
"""

#: The nodes with their siblings on each of these levels; a side without a sibling is null.
WITH_SIBLINGS = f"""
transform(nodes, (node, i) -> struct(node, transform(filter(sequence(0, {LEVELS - 1}), n -> n < height), n -> struct(
    if(shiftright(i, n) % 2 = 1, levels[n][shiftright(i, n) - 1], null) AS left,
    if(shiftright(i, n) % 2 = 1, null, get(levels[n], shiftright(i, n) + 1)) AS right)) AS siblings))
"""

FOLD = f"""aggregate(siblings, %s, (own, s) -> {DIGEST.format(
    "coalesce(lower(hex(s.left)), ''), lower(hex(own)), coalesce(lower(hex(s.right)), '')")})"""
APPEND = "aggregate(siblings, %s, (proof, s) -> concat(proof, coalesce(s.left, s.right, X'')))"

CLIMB = f"""
WITH RECURSIVE climb(row, parent, proof, folded, roots) AS (
    SELECT row, parent, {APPEND % "X''"}, {FOLD % "row.claimed"}, roots FROM {{leaves}}
    UNION ALL
    SELECT c.row, n.parent, {APPEND % "c.proof"}, {FOLD % "c.folded"}, concat(c.roots, n.roots)
    FROM climb c JOIN {{nodes}} n ON c.parent = n.id
)
SELECT row, proof, folded, roots FROM climb WHERE parent IS NULL LIMIT ALL
"""


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each led by its length in bytes so that no two records read alike; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each ``tree`` by ``place``, from 0 in the order of ``row``, and count them as ``members``.

    No task holds a whole tree: rows are sorted over all tasks, and each task's
    share of a tree starts where the shares before it end.
    """
    sorted_rows = materialize(leaves.repartitionByRange("tree", "row").withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy("tree")
    shares = sorted_rows.groupBy("tree", "part").agg(F.count("*").alias("here")).select(
        "tree", "part", (F.sum("here").over(whole.orderBy("part")) - F.col("here")).alias("before"), F.sum("here").over(whole).alias("members"))
    local = F.row_number().over(Window.partitionBy("tree", "part").orderBy("row")) - 1
    return sorted_rows.withColumn("local", local).join(shares, ["tree", "part"]).withColumn(
        "place", F.col("before") + F.col("local")).drop("part", "before", "local")


def _node_rows(leaves: DataFrame, end: Column) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of all trees of ``leaves``, one frame for each row on the way up, and the trees' roots.

    ``leaves`` has id, tree, row and hash.  ``end`` is the parent that a tree's last rows get.
    """
    steps, roots, nodes = [], [], _placed(leaves)
    while not steps or not nodes.isEmpty():
        blocks = nodes.groupBy("tree", "members", F.expr(f"place div {SPAN}").alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "hash", "id", "row"))).alias("nodes"))
        last = F.col("members") <= SPAN
        height = F.when(last, F.ceil(F.log2("members"))).otherwise(LEVELS).cast("int")
        built = materialize(blocks.withColumn("height", height).withColumn("levels", F.expr(BLOCK_LEVELS)).withColumn(
            "top", F.expr("element_at(levels, -1)[0]")).withColumn("id", F.concat_ws("/", "tree", F.lit(len(steps) + 1), "block")))
        steps.append(built.select(
            F.when(last, end).otherwise(F.col("id")).alias("parent"), F.when(last, F.array("top")).otherwise(F.array()).alias("roots"),
            F.inline(F.expr(WITH_SIBLINGS))).select("node.id", "node.row", "parent", "siblings", "roots"))
        roots.append(built.where(last).select("tree", F.col("top").alias("hash")))
        nodes = built.where(~last).select("id", "tree", F.expr(f"(members + {SPAN - 1}) div {SPAN}").alias("members"),
                                          F.col("block").alias("place"), F.col("top").alias("hash"), F.expr("nodes[0].row").alias("row"))
    return steps, reduce(DataFrame.unionAll, roots)


def prove(rows: DataFrame, group: str, key: str, digest: Column, claimed: Column) -> DataFrame:
    """Build the manifest of ``rows`` and check a claimed digest of each row against it.

    ``digest`` and ``claimed`` are digests in hex.  Returns, for every row, its
    key (under that name), leaf, subroot (of its group), root, proof (the
    siblings' digests from leaf to root, joined), folded_root (what the claim
    leads to) and verified.

    A null group is a group of its own and comes first; null keys come first in
    their group.  Repeated rows are leaves of their own; rows with one key are
    ordered by digest.  An empty table gives an empty result.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = materialize(rows.select(
        F.lit(None).cast("string").alias("id"), named.alias("tree"), F.unhex(digest).alias("hash"),
        F.struct(F.col(key).alias("key"), F.unhex(digest).alias("leaf"), F.unhex(claimed).alias("claimed")).alias("row")))
    up = F.concat("tree", F.lit("/root"))
    (first, *upper), roots = _node_rows(leaves, up)
    above = roots.select(up.alias("id"), F.lit("").alias("tree"), "hash", F.struct(F.col("tree").alias("key")).alias("row"))
    top, _ = _node_rows(above, F.lit(None).cast("string"))
    nodes = materialize(reduce(DataFrame.unionAll, [n.drop("row") for n in upper + top]))
    climbed = rows.sparkSession.sql(CLIMB, leaves=first, nodes=nodes)
    text = {name: F.lower(F.hex(c)) for name, c in {
        "leaf": F.col("row.leaf"), "subroot": F.col("roots")[0], "root": F.col("roots")[1], "proof": F.col("proof"), "folded_root": F.col("folded")}.items()}
    return climbed.select(F.col("row.key").alias(key), *[c.alias(name) for name, c in text.items()], (F.col("folded") == F.col("roots")[1]).alias("verified"))


def tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest and proofs of all documents, with a changed length claimed for about every seventh."""
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = record_digest(*[F.try_add("n_chars", F.lit(1)) if c == "n_chars" else F.col(c) for c in fields])
    claimed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, changed).otherwise(record_digest(*fields))
    proven = prove(docs, "lang", "doc_id", record_digest(*fields), claimed)
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
