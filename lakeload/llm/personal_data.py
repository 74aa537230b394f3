"""Find and remove personal data, and the words that give it away.

Emails, network addresses, card and phone numbers are found by their form. The
corpus then tells which words disclose such an entity: by how much a word's
presence in a text raises the chance of the entity, as a share of all the
information in the entity. A word that hardly occurs in texts without one
person's address names that person, and is removed from every text.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import read_table, shared_dir

#: The kinds of entities in the order of reports. No pattern can backtrack over a long run: possessive
#: repeats, and an email starts where its run of characters does or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SPANS = "array<struct<start:int,end:int,value:string>>"

#: Any run of these is a word, and may disclose an entity that stands anywhere in the same text.
LETTER = r"[\p{L}\p{M}]"
#: Shorter words are names only if some text with the entity writes them with a capital, or in a script without any.
LONG = 4
CAPITAL = r"[\p{Lu}\p{Lt}\p{Lo}]"
#: The share of an entity's information that a word may disclose, and the different texts needed to judge.
MOST_DISCLOSED = 0.9
LEAST_TEXTS = 3
#: A table of up to so many short rows is sent to every task, so that the texts need not move to it.
SENT_ROWS = 1_000_000


def _place(text: Column, matches: Column, pattern: str | Column) -> Column:
    """The matches of ``pattern`` in ``text`` with their places in code points."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add)["spans"]).otherwise(F.array().cast(SPANS))


def _is_real(kind: str, value: Column) -> Column:
    """Whether a match of the form of ``kind`` can be one."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def with_entities(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with an array of spans for each kind of entity in the column ``text``."""
    matched = rows.withColumns(
        {f"{kind}_found": F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0)) for kind, p in PATTERNS.items()}
    )
    placed = matched.withColumns({kind: _place(F.col(text), F.col(f"{kind}_found"), p) for kind, p in PATTERNS.items()})
    return placed.withColumns(
        {kind: F.filter(kind, lambda s: _is_real(kind, s["value"])) for kind in PATTERNS}
    ).drop(*[f"{kind}_found" for kind in PATTERNS])


def _without_emails(text: Column) -> Column:
    """``text`` with blanks in place of emails; all else keeps its place."""
    pattern = PATTERNS["email"]
    blanks = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.repeat(F.lit(" "), F.length(m)))
    parts = F.zip_with(F.split(text, pattern, -1), blanks, lambda gap, blank: F.concat(gap, F.coalesce(blank, F.lit(""))))
    return F.when(F.contains(text, F.lit("@")), F.array_join(parts, "")).otherwise(text)


def _words(text: Column) -> Column:
    """The different words of a text, as they are written there."""
    return F.array_distinct(F.regexp_extract_all(_without_emails(text), F.lit(f"{LETTER}++"), F.lit(0)))


def _held(rows: DataFrame) -> DataFrame:
    """``rows`` with a hint to send them to every task if they are few. The hint changes no result."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def _disclosing(found: DataFrame, documents: DataFrame) -> DataFrame:
    """The lower-cased words, as ``term``, that disclose an entity by more than allowed.

    Everything is counted in distinct texts: copies of a document are no evidence
    for a word nor against it, and a passage in unlike documents counts in each.
    ``found`` lists the entities of every text.
    """
    holds = found.select("whole_text", F.explode("entities").alias("entity")).distinct()
    entities = holds.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= LEAST_TEXTS)
    holders = holds.join(entities, "entity").groupBy("whole_text").agg(F.collect_list("entity").alias("entities")).checkpoint()
    texts = documents.select("whole_text", "text").distinct()
    words = F.explode(F.array_distinct(F.transform(_words(F.col("text")), F.lower))).alias("term")
    short = F.filter(_words(F.col("text")), lambda w: (F.length(w) < LONG) & w.rlike(CAPITAL))
    near = texts.join(_held(holders), "whole_text").select("entities", F.transform(short, F.lower).alias("short"), words)
    is_name = (F.length("term") >= LONG) | F.array_contains("short", F.col("term"))
    pairs = near.select("term", is_name.alias("is_name"), F.explode("entities").alias("entity")).groupBy("entity", "term")
    pairs = pairs.agg(F.count("*").alias("together"), F.max("is_name").alias("is_name"))
    pairs = pairs.where(F.col("is_name") & (F.col("together") >= LEAST_TEXTS))
    common = texts.select(words).groupBy("term").agg(F.count("*").alias("with_term"))
    total = found.agg(F.countDistinct("whole_text").alias("total"))
    told = F.log(F.col("together") * F.col("total") / (F.col("with_entity") * F.col("with_term")))
    whole = F.log(F.col("total") / F.col("with_entity"))
    joined = common.join(pairs, "term").join(entities, "entity").join(F.broadcast(total))
    return joined.where((whole > 0) & (told >= MOST_DISCLOSED * whole)).select("term").distinct()


def personal_spans(documents: DataFrame) -> DataFrame:
    """``(doc_id, content, spans)`` of every row: where its whole ``text`` holds personal data.

    ``spans`` is an array of ``(kind, start, end)`` by kind, then place: kinds
    number into ``KINDS``, places are code points and ends are exclusive. Spans of
    different kinds may overlap. ``content`` is a hash of id and text, by which the
    result is joined back to its rows. A null or empty text has no spans.
    ``documents`` is read several times.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", content_key().alias("content"), F.xxhash64(text).alias("whole_text"), text.alias("text"))
    base = F.flatten(
        F.array(*[F.transform(k, lambda e: _span(i, e)) for i, k in enumerate(PATTERNS)])
    )
    named = F.flatten(
        F.array(*[F.transform(k, lambda e: F.concat(F.lit(f"{k}:"), F.lower(e["value"]))) for k in PATTERNS])
    )
    found = with_entities(rows, "text").select(
        "doc_id", "content", "whole_text", base.alias("spans"), F.array_distinct(named).alias("entities")
    ).checkpoint()
    telling = _disclosing(found, rows).checkpoint()
    written = rows.select("whole_text", F.explode(_words(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    places = written.join(_held(telling), "term").groupBy("whole_text").agg(F.collect_set("word").alias("words")).checkpoint()
    pattern = F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join("words", "|"), F.lit(f")(?!{LETTER})"))
    holding = rows.select("whole_text", "text").join(_held(places), "whole_text")
    holding = holding.select("whole_text", _without_emails(F.col("text")).alias("text"), pattern.alias("pattern"))
    matches = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    placed = F.transform(_place(F.col("text"), matches, F.col("pattern")), lambda s: _span(KINDS.index("term"), s))
    terms = holding.select("whole_text", placed.alias("terms")).dropDuplicates(["whole_text"])
    every = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms"))
    return found.join(terms, "whole_text", "left").select("doc_id", "content", every.alias("spans"))


def _span(kind: int, entity: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), entity["start"].alias("start"), entity["end"].alias("end"))


def content_key() -> Column:
    """What identifies a row's id and text together."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def sanitised(documents: DataFrame) -> DataFrame:
    """``documents`` with every personal span of ``text`` replaced by its kind, like ``<email>``.

    A null text stays null. All other columns, and the number of rows, stay as they are.
    """
    spans = personal_spans(documents).where(F.size("spans") > 0)
    spans = spans.groupBy("content").agg(F.first("spans").alias("spans"))
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    rows = documents.select(F.struct("*").alias("row"), F.col("text"), content_key().alias("content"))

    def cut(so_far: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0)))
        mark = F.when(span["start"] >= so_far["at"], F.get(names, span["kind"])).otherwise(F.lit(""))
        return F.struct(
            F.concat(so_far["text"], before, mark).alias("text"), F.greatest(so_far["at"], span["end"]).alias("at")
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate(
        ordered, start, cut, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    )
    joined = rows.join(spans, "content", "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """What personal data every document holds, how much of each kind and where."""
    spans = personal_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = {
        f"n_{kind}": F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
        for i, kind in enumerate(KINDS[:-1])
    }
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    return spans.select(
        "doc_id", *[c.alias(n) for n, c in counts.items()], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
