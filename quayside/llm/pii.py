"""Personal data by patterns, and further identifiers by the contexts they share with it.

Mail and network addresses, card and phone numbers are found by their form.
These seeds then teach contexts: the one or two words before them.  Every word
that follows such a context anywhere is a candidate, whatever it looks like.
Contexts and words form a graph on which confidence spreads in rounds.  A context
is trusted if it precedes enough different known identifiers and mostly such; a
word is as likely an identifier as the share of all its occurrences that trusted
contexts precede, so ordinary words, which stand everywhere, stay out.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import join_known, materialize, read_table, stored

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_SEEDS = 5
LEAST_CONFIDENCE = 0.5

# What each kind looks like.  Matches may only begin where a run of its first
# characters begins (or the last match ended), and repetitions never give back
# what they took: neither changes a match, both keep the search linear.
MAIL_NAME, MAIL_LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
FORMS = {
    "email": rf"(?:\G|(?<!{MAIL_NAME})){MAIL_NAME}++@{MAIL_LABEL}++(?:\.{MAIL_LABEL}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Strings of these forms are no candidates, valid or not; a card number here has its full length.
SEED_LIKE = "|".join([r"(?<![^\s@])[^\s@]++@[^\s@]++", FORMS["ip"], r"[0-9](?:[\x20-]?[0-9]){13,}+", FORMS["phone"]])
MARK = "\uFFFC"
ENDINGS = ".,;:!?)"
PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
LUHN = """aggregate(sequence(1, length(digits)), 0, (sum, i) -> sum + case when i % 2 = 1 then int(substring(digits, -i, 1))
          else int(substring('0246813579', int(substring(digits, -i, 1)) + 1, 1)) end) % 10 = 0"""
VALID = f"""case kind when 'ip' then value rlike '^{PART}(?:[.]{PART}){{3}}$'
            when 'card' then case when length(digits) between 14 and 19 then {LUHN} else false end
            when 'phone' then length(digits) between 10 and 15 else true end"""


def _matches(text: str, kind: str) -> Column:
    """Matches of one form and the texts between them."""
    form = F.lit(FORMS[kind])
    return F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all(text, form, F.lit(0)).alias("found"), F.split(text, FORMS[kind], -1).alias("gaps"))


def find_matches(docs: DataFrame) -> DataFrame:
    """Every match of every form in whole texts: doc_id, kind, start, end, value and up to two words ``before`` it.

    Positions count characters, the end is exclusive.  Matches that fail the
    check of their kind are left out.
    """
    some = docs.select("doc_id", "text").where("text rlike '[@0-9]'")
    kinds = some.select("doc_id", F.explode(F.array(*[_matches("text", k) for k in FORMS])).alias("m")).where("size(m.found) > 0")
    rows = kinds.select("doc_id", "m.kind", F.posexplode(F.arrays_zip("m.found", "m.gaps")).alias("at", "pair")).where("pair.found is not null")
    rows = rows.select("doc_id", "kind", "at", F.col("pair.found").alias("value"), F.length("pair.gaps").alias("gap"),
                       F.split(F.lower("pair.gaps"), r"\s+").alias("before"))
    # the last piece touches the match; the two before it are its context
    rows = rows.withColumn("before", F.array_compact(F.array(F.try_element_at("before", F.lit(-3)), F.try_element_at("before", F.lit(-2)))))
    order = Window.partitionBy("doc_id", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("value")).over(order)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    checked = placed.withColumn("digits", F.regexp_replace("value", "[^0-9]", "")).where(VALID)
    return checked.select("doc_id", "kind", "start", "end", "value", "before")


def _contexts(before: str) -> Column:
    """The last word of ``before``, and the last two if there are two."""
    words = F.filter(before, lambda w: w != "")
    return F.when(F.size(words) > 1, F.array(F.element_at(words, -1), F.array_join(words, " "))).otherwise(words)


def _candidates(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Words behind the given contexts (hashes): value, context (hash), pair (whether it has two words) and n, how often."""
    words = docs.select(F.split(F.regexp_replace("text", SEED_LIKE, MARK), r"\s+").alias("words"))
    places = words.select("words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("at")).where("size(words) > 1")
    near = places.select(F.expr(f"rtrim('{ENDINGS}', words[at])").alias("value"), F.expr("lower(words[at - 1])").alias("one"),
                         F.expr("lower(get(words, at - 2))").alias("two")).where(f"value <> '' AND one <> '' AND NOT contains(value, '{MARK}')")
    pairs = F.array(F.struct(F.xxhash64("one").alias("context"), F.lit(False).alias("pair")),
                    F.struct(F.xxhash64(F.concat_ws(" ", "two", "one")).alias("context"), F.lit(True).alias("pair")))
    each = near.select("value", F.explode(F.when(F.coalesce("two", F.lit("")) != "", pairs).otherwise(F.slice(pairs, 1, 1))).alias("c")).select("value", "c.*")
    return join_known(each, contexts, "context").groupBy("value", "context", "pair").agg(F.count("*").alias("n"))


def _places(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Every occurrence of the given values (``value``, ``hash``) as a word: doc_id, start, end."""
    split = docs.select("doc_id", F.split("text", r"\s").alias("words"))
    word = F.expr(f"rtrim('{ENDINGS}', word)")
    each = split.select("doc_id", F.posexplode("words").alias("at", "word")).select("doc_id", "at", word.alias("value")).where("value <> ''")
    met = join_known(each.withColumn("hash", F.xxhash64("value")), values.select("hash"), "hash").join(values, ["hash", "value"], "left_semi")
    hits = met.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("at", F.length("value").alias("size")))).alias("hits"))
    found = materialize(hits.withColumn("hits", F.expr(
        "transform(hits, (h, k) -> named_struct('from', if(k = 0, 0, get(hits, k - 1).at), 'at', h.at, 'size', h.size))")))
    # from one hit to the next, each word counts with the space behind it
    step = F.expr("if(hit.at = 0, 0, length(array_join(slice(words, hit.from + 1, hit.at - hit.from), ' ')) + 1)")
    each = split.join(found, "doc_id").select("doc_id", "words", F.posexplode("hits").alias("k", "hit"))
    placed = each.select("doc_id", "k", "hit.size", step.alias("step"))
    start = F.sum("step").over(Window.partitionBy("doc_id").orderBy("k"))
    return placed.select("doc_id", start.alias("start"), (start + F.col("size")).alias("end"))


def discover(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Words that trusted contexts mark as identifiers: value and its hash."""
    taught = matches.select("value", F.explode(_contexts("before")).alias("words")).select("value", F.xxhash64("words").alias("context"))
    taught = materialize(taught.distinct())
    seeds = taught.groupBy("context").agg(F.count("*").alias("seeds"))
    scores = None
    with stored(_candidates(docs, materialize(taught.select("context").distinct()))) as edges:
        # the candidates are many, so they are never shuffled again; each round looks up the few that it needs
        sizes = materialize(edges.groupBy("context").agg(F.count("*").alias("words")))
        for _ in range(ROUNDS):
            known = seeds.join(sizes, "context", "left").withColumn("words", F.coalesce("words", F.lit(0)))
            if scores is None:
                known = known.withColumn("sum", F.lit(0.0)).withColumn("found", F.lit(0))
            else:
                scored = join_known(edges.withColumn("hash", F.xxhash64("value")), scores.select("hash").distinct(), "hash").join(scores, ["hash", "value"])
                behind = scored.groupBy("context").agg(F.sum("score").alias("sum"), F.count_if(F.col("score") >= LEAST_CONFIDENCE).alias("found"))
                known = known.join(behind, "context", "left").fillna(0, ["sum", "found"])
            trust = (F.col("seeds") + F.col("sum")) / (F.col("seeds") + F.col("words"))
            trusted = known.where(F.col("seeds") + F.col("found") >= LEAST_SEEDS).where(trust >= LEAST_CONFIDENCE)
            trusted = materialize(trusted.select("context"))
            marked = join_known(edges, trusted, "context").groupBy("value", "pair").agg(F.sum("n").alias("n"))
            marked = materialize(marked.groupBy("value").agg(F.max("n").alias("n")).withColumn("hash", F.xxhash64("value")))
            words = docs.select(F.explode(F.split("text", r"\s+")).alias("word")).select(F.expr(f"rtrim('{ENDINGS}', word)").alias("value"))
            met = join_known(words.withColumn("hash", F.xxhash64("value")), marked.select("hash").distinct(), "hash")
            share = F.col("n") / F.col("all")
            scores = materialize(marked.join(met.groupBy("value").agg(F.count("*").alias("all")), "value").select("value", "hash", share.alias("score")))
    return scores.where(F.col("score") >= LEAST_CONFIDENCE).select("value", "hash")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id and ``spans``, an array of (start, kind, end), in order.

    Kinds are email, ip, card, phone, and identifier for what contexts reveal;
    an identifier never overlaps the others.  ``order`` in each span ranks the
    kinds as listed.  Null and empty texts have no spans; doc_id must be unique.
    """
    matches = materialize(find_matches(docs))
    spans = matches.select("doc_id", "kind", "start", "end")
    values = materialize(discover(docs.select("text"), matches))
    if not values.isEmpty():
        spans = spans.union(_clear_of(_places(docs, values), spans))
    rank = F.array_position(F.array(*map(F.lit, (*KINDS, "identifier"))), F.col("kind")).alias("order")
    spans = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", rank, "end", "kind"))).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:bigint,order:bigint,end:bigint,kind:string>>)")
    return docs.select("doc_id").join(materialize(spans), "doc_id", "left").withColumn("spans", F.coalesce("spans", none))


def _clear_of(found: DataFrame, seeds: DataFrame) -> DataFrame:
    """Identifiers that no seed of their document overlaps."""
    both = found.select("doc_id", F.lit("identifier").alias("kind"), "start", "end").union(seeds)
    order = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    known = F.col("kind") != "identifier"
    begun = F.max(F.when(known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    following = Window.partitionBy("doc_id").orderBy(F.desc("start"), F.desc("end"), F.desc("kind"))
    next_seed = F.min(F.when(known, F.col("start"))).over(following.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = F.coalesce(begun > F.col("start"), F.lit(False)) | F.coalesce(next_seed < F.col("end"), F.lit(False))
    return both.withColumn("overlaps", overlaps).where(~known & ~F.col("overlaps")).select("doc_id", "kind", "start", "end")


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = F.expr(listed.format("filter(spans, s -> s.kind <> 'identifier')"))
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))
