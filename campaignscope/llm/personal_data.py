"""Personal data: contact details and numbers by pattern, and terms that give them away.

Everything runs as built-in Spark functions. Patterns are written so that the regular expression
engine never tries the same stretch of text twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignscope.llm.grouping import group_for_join
from campaignscope.llm.storage import Workspace, read_documents

# Kinds in order of report. A pattern may start after its last match or where its first run of characters starts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})){3}$"
TERM = r"[\p{L}\p{N}]{2,}"

CONTEXT = 60                   # characters on either side of a value whose terms are related to it
LEAST_CONTEXTS = 3             # different contexts in which a term must stand beside a value
SAMPLES = 4                    # word triples of a document by which near copies are told
GENERALISED = 0.5              # share of a term's documents that hold the value, from which it is replaced
REMOVED = 0.9                  # and from which it is left out

BLOCK = 128                    # spans gathered at once
SPAN = "struct<start:long,end:long,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a match of a kind counts."""
    return lambda x: _checks(x["value"])[kind]


def _checks(value: Column) -> dict[str, Column]:
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP_PARTS),
        "card": n.between(13, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": n.between(9, 15),
    }


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, though ``use`` may need it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; an empty one gives one empty block."""
    number = lambda x: F.greatest(F.ceil(F.size(x) / BLOCK), F.lit(1)).cast("int")
    return _once(items, lambda x: F.transform(F.sequence(F.lit(0), number(x) - 1), lambda k: F.slice(x, k * BLOCK + 1, F.lit(BLOCK))))


def _folded(items: Column, first: Column, start: Callable[[Column, Column], Column], merge: Callable, finish: Callable) -> Column:
    """Fold an array block by block: the results of all blocks, after ``first``.

    A fold that gathers an array or a text copies what it has at each step. Blocks keep that short, so
    the time grows with the number of items and not with its square. ``start`` gets the result
    before a block and the block.
    """
    one_more = lambda done, block: F.concat(done, F.array(F.aggregate(block, start(F.element_at(done, -1), block), merge, finish)))
    return F.aggregate(_blocks(items), F.array(first), one_more)


def _matches(text: Column, pattern: Column) -> Column:
    """All matches of a pattern with the code points they cover."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # The text between matches gives their places.
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    begin = lambda at: F.struct(at.cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = (start + F.length(x["value"])).cast("long")
        span = F.struct(start.cast("long").alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(f"array<{SPAN}>").alias("spans"))

    located = _folded(parts, begin(F.lit(0)), lambda before, _: begin(before["at"]), add, lambda done: done)
    return F.when(F.regexp_like(text, pattern), F.flatten(F.transform(located, lambda x: x["spans"]))).otherwise(F.array().cast(f"array<{SPAN}>"))


def _with_patterns(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("*", *(
        F.filter(_matches(text, F.lit(pattern)), _valid(kind)).alias(kind) for kind, pattern in PATTERNS.items()
    ))


def _without_near_copies(documents: DataFrame) -> DataFrame:
    """Rows (document, original): near copies have one original, the smallest document that shares a sample of their word triples."""
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    following = lambda k: F.slice(words, F.lit(k), F.size(words))
    triples = documents.select("document", F.transform(F.arrays_zip(words.alias("a"), following(2).alias("b"), following(3).alias("c")), lambda x: F.xxhash64(x)).alias("triples"))
    hashed = lambda k: lambda x: F.xxhash64(x, F.lit(k))
    least = [F.array_min(F.transform("triples", hashed(k))) for k in range(SAMPLES)]
    samples = triples.select("document", F.explode(F.array(*least)).alias("sample"))
    originals = group_for_join(samples, ["sample"], F.min("document").alias("original"))
    return samples.join(originals, "sample").groupBy("document").agg(F.min("original").alias("original"))


def _surroundings(block: Column) -> Column:
    """Each value of a block of spans with the text before and after it.

    Finding a place takes as long as the text before it, so a block works on its own stretch of text.
    """
    first = F.greatest(F.element_at(block, 1)["start"] - CONTEXT, F.lit(0))
    last = F.array_max(F.transform(block, lambda x: x["end"])) + CONTEXT
    stretch = F.struct(first.alias("at"), F.col("text").substr((first + 1).cast("int"), (last - first).cast("int")).alias("text"))

    def around(x: Column, near: Column) -> Column:
        start, end = x["start"] - near["at"], x["end"] - near["at"]
        before = near["text"].substr(F.greatest(start - CONTEXT + 1, F.lit(1)).cast("int"), F.least(start, F.lit(CONTEXT)).cast("int"))
        after = near["text"].substr((end + 1).cast("int"), F.lit(CONTEXT))
        return F.struct(F.lower(x["value"]).alias("value"), before.alias("before"), after.alias("after"))

    return _once(stretch, lambda near: F.transform(block, lambda x: around(x, near)))


def _revealing_terms(found: DataFrame, work: Workspace) -> DataFrame:
    """Terms that give away a protected value, with the share of their documents that hold it.

    Terms beside a value are candidates. Counts over all documents then tell in how many a term
    occurs, and in how many of those the value does, wherever it stands. Copies of a passage show the same context and near copies of a document have the same
    original; each counts once as evidence. The text on one side may always be the same, as after
    an address that ends a mail.
    """
    found = found.withColumn("document", F.coalesce("doc_id", F.xxhash64("text")))
    holding = work.keep(found.select("document", "text", F.array_sort(F.concat(*PATTERNS)).alias("spans")).where(F.size("spans") > 0)
                        .withColumn("row", F.monotonically_increasing_id()))
    near = holding.select("document", F.inline(F.flatten(F.transform(_blocks(F.col("spans")), _surroundings)))).withColumn("context", F.concat_ws(" ", "before", "after"))
    # The first and last term of a context may be cut off, so they aren't used.
    terms = F.array_distinct(F.regexp_extract_all(F.lower("context"), F.lit(rf"(?<=[^\p{{L}}\p{{N}}]){TERM}(?=[^\p{{L}}\p{{N}}])"), F.lit(0)))
    originals = _without_near_copies(holding.select("document", "text"))
    beside = near.select("document", "value", F.xxhash64("before", "after").alias("context"), F.explode(terms).alias("term")).join(originals, "document").groupBy("value", "term").agg(
        F.least(F.count_distinct("context"), F.count_distinct("original")).alias("contexts")
    ).where(F.col("contexts") >= LEAST_CONTEXTS)
    all_terms = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    spread = found.select(F.explode(all_terms).alias("term")).groupBy("term").count()
    values = F.array_distinct(F.transform("spans", lambda x: F.lower(x["value"])))
    holders = holding.select("row", F.explode(values).alias("value"))
    # A term in more documents than this can't reach the share, so it needs no count of its own.
    most = holders.groupBy("value").agg((F.count("*") / GENERALISED).alias("most"))
    candidates = work.keep(beside.join(spread, "term").join(most, "value").where("count <= most").select("value", "term", "count"))
    wanted = holders.join(candidates.select("value", "term"), "value")
    held = holding.select("row", F.explode(all_terms).alias("term")).join(candidates.select("term").distinct(), "term")
    together = wanted.join(held, ["row", "term"]).groupBy("value", "term").agg(F.count("*").alias("together"))
    return candidates.join(together, ["value", "term"]).groupBy("term").agg(F.max(F.col("together") / F.col("count")).alias("disclosure")).where(
        F.col("disclosure") >= GENERALISED
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add the personal data of every document as arrays of spans, one column per kind.

    email, ip, card and phone hold the valid matches of ``PATTERNS``, found left to right. Column
    term holds terms of two or more letters or digits that disclose a protected value: at least
    half of the documents with the term hold the value too, anywhere in their text, and three or
    more show both side by side in different contexts. Spans count code points; the end is exclusive. All input columns and rows are kept.
    A null text has no spans. Input columns named like the results are replaced.
    """
    work = Workspace(documents.sparkSession, "personal-data")
    documents = documents.drop(*PATTERNS, "term", "removed_terms", "pattern")
    found = _with_patterns(documents)
    terms = work.keep(_revealing_terms(found.select("doc_id", "text", *PATTERNS), work))
    none = F.array().cast(f"array<{SPAN}>")
    if terms.isEmpty():
        return found.withColumn("term", none).withColumn("removed_terms", F.array().cast("array<string>"))
    # A handful of terms in most corpora: Spark broadcasts them if their table is small.
    holders = documents.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term")).join(
        terms, "term"
    ).groupBy("doc_id").agg(
        F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(F.collect_set("term")), "|"), F.lit(r")(?![\p{L}\p{N}])")).alias("pattern"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVED, F.col("term"))).alias("removed_terms"),
    )
    joined = found.join(work.keep(holders), "doc_id", "left")
    located = F.when(F.col("pattern").isNotNull(), _matches(F.col("text"), F.coalesce("pattern", F.lit("(?!)")))).otherwise(none)
    return joined.withColumn("term", located).drop("pattern")


def _labelled(kind: str) -> Callable[[Column], Column]:
    """A span with what replaces it."""

    def label(x: Column) -> Column:
        replacement = F.lit(f"[{kind.upper()}]")
        if kind == "term":
            replacement = F.when(F.array_contains("removed_terms", F.lower(x["value"])), "").otherwise(replacement)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), replacement.alias("label"))

    return label


def remove_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data in column text by its kind, such as [EMAIL]; other columns stay.

    Terms that almost always go with a protected value are left out; other revealing terms are
    replaced by [TERM]. Where spans overlap, all they cover goes and the first names the kind. Null
    texts stay null. Other columns may have any name.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    found = find_personal_data(documents.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others")))
    labelled = F.array_sort(F.concat(*(F.transform(kind, _labelled(kind)) for kind in (*PATTERNS, "term"))))
    text = F.col("text")
    cut = lambda x, a, b: x.substr((a + 1).cast("int"), (b - a).cast("int"))
    state = lambda clean, at, base, near: F.struct(clean.alias("clean"), at.alias("at"), base.alias("base"), near.alias("near"))

    def start(before: Column, block: Column) -> Column:
        """A block works on the stretch of text that its spans cover, since finding a place takes as long as the text before it."""
        reach = F.greatest(before["at"], F.coalesce(F.array_max(F.transform(block, lambda x: x["end"])), F.lit(0).cast("long")))
        return state(F.lit(""), before["at"], before["at"], cut(text, before["at"], reach))

    def replace(done: Column, x: Column) -> Column:
        between = cut(done["near"], done["at"] - done["base"], x["start"] - done["base"])
        clean = F.when(x["start"] >= done["at"], F.concat(done["clean"], between, x["label"])).otherwise(done["clean"])
        return state(clean, F.greatest(done["at"], x["end"]), done["base"], done["near"])

    piece = lambda clean, at: F.struct(clean.alias("clean"), at.alias("at"))
    pieces = _folded(labelled, piece(F.lit(""), F.lit(0).cast("long")), start, replace, lambda done: piece(done["clean"], done["at"]))
    rest = text.substr((F.element_at("pieces", -1)["at"] + 1).cast("int"), F.length(text))
    clean = F.concat(F.array_join(F.transform("pieces", lambda x: x["clean"]), ""), rest)
    some = sum((F.size(kind) for kind in (*PATTERNS, "term")), F.lit(0)) > 0
    replaced = found.select("doc_id", "text", "others", F.when(some, pieces).alias("pieces")).withColumn(
        "text", F.when(F.col("pieces").isNotNull(), clean).otherwise(text))
    return replaced.select(*(F.col(f"others.`{c}`") if c in others else F.col(c) for c in documents.columns))


def _listed(*kinds: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    place = lambda kind: lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"])
    return F.array_join(F.concat(*(F.transform(kind, place(kind)) for kind in kinds)), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document of the folder."""
    found = find_personal_data(read_documents(spark, folder))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(*PATTERNS), 256).alias("base_sha256"), _listed(*PATTERNS, "term").alias("spans"),
    )
