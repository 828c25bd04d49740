"""Personal data in texts, and the words that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  Removing those is not
enough where a nearby word points to the same person, as a name beside an address does.
How much a term reveals about an entity is its pointwise mutual information, as a share of what
there is to know:

    log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

It is 1 for a term found only with that entity.  Terms above ``GENERALISE`` are replaced by
their kind, those above ``REMOVE`` are taken out.  All probabilities are shares of the different
texts: a copied text counts once, a passage repeated in different texts counts in each.  A term
seen with the entity in under ``TEXTS`` of them is left alone.

Null texts hold nothing.  Rows equal in key and text get the same result each.  Everything here
is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.operators.sizing import bounded_broadcast
from marginalia.session import materialize

# A match can start only where the last one ended or where its first run of characters does.
# This and the possessive repeats keep long runs of such characters linear.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
_LETTER = r"[\p{L}\p{N}'-]"
# Short words are judged if they begin with a capital, as names do.
TERM = rf"(?<!{_LETTER})(?:\p{{Lu}}{_LETTER}++|\p{{L}}{_LETTER}{{3,}}+)"

NEAR = 60  # characters on each side of an entity, and the rest of the words cut there
MAX_WORD = 100  # characters of a word looked at beyond that
TEXTS = 3
GENERALISE = 0.5
REMOVE = 0.9
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Spans of all matches: what stands between them gives their places."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps,
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(so_far: Column, x: Column) -> Column:
        begin = so_far.at + x.gap
        end = begin + F.length(x.value)
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        x.value.alias("value"))
        return F.struct(end.alias("at"), F.array_append(so_far.spans, span).alias("spans"))

    return F.aggregate(F.filter(pairs, lambda x: x.value.isNotNull()), start, add, lambda x: x.spans)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _is_byte(part: Column) -> Column:
    """Whether a run of digits is a number up to 255."""
    return part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")


def entities(text: Column) -> Column:
    """All personal data in a text, by start and kind."""
    def some(hint: str, pattern: str, kind: str) -> Column:
        found = matches(text, pattern, kind, KINDS.index(kind))
        return F.when(text.rlike(hint), found).otherwise(F.array().cast(_SPAN))

    length = lambda x: F.length(_digits(x.value))
    return F.array_sort(F.concat(
        some("@", EMAIL, "email"),
        F.filter(some(r"[0-9]\.[0-9]", IP, "ip"), lambda x: F.forall(F.split(x.value, r"\."), _is_byte)),
        F.filter(some("[0-9][ -]?[0-9]", CARD, "card"),
                 lambda x: length(x).between(14, 19) & F.call_function("luhn_check", _digits(x.value))),
        F.filter(some(r"\+[0-9]", PHONE, "phone"), lambda x: length(x).between(10, 15))))


def _neighbours(found: DataFrame) -> DataFrame:
    """``row``, ``entity``, ``copy`` (equal for equal texts) and each ``term`` near the entity, with its place."""
    near = found.select("row", "copy", F.explode("near").alias("x")).select(
        "row", "copy", F.when(F.col("x.kind") == "email", F.lower("x.value")).otherwise(_digits(F.col("x.value"))).alias("entity"), "x")

    def terms(side: str, at: Column) -> Column:
        return F.transform(matches(F.col(side), TERM, "term", len(KINDS)), lambda t: F.struct(
            (t.start + at).alias("start"), (t.end + at).alias("end"), t.value.alias("value")))

    sides = F.concat(terms("x.before", F.col("x.before_at")), terms("x.after", F.col("x.end")))
    return near.select("row", "entity", "copy", F.explode(sides).alias("t")).select(
        "row", "entity", "copy", "t.start", "t.end", "t.value", F.lower("t.value").alias("term"))


def revealing_terms(documents: DataFrame, neighbours: DataFrame, texts: int = TEXTS) -> DataFrame:
    """``entity``, ``term`` and ``disclosure`` of the terms seen near an entity in enough different texts."""
    together = (neighbours.select("entity", "term", "copy").distinct().groupBy("entity", "term")
                .agg(F.count("*").alias("both")).where(F.col("both") >= texts))
    together = materialize(together, "revealing-pairs")
    seen = neighbours.select("entity", "copy").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    # Of equal texts only the first row is read, and words are counted before they are joined.
    repeated = (documents.groupBy("copy").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
                .select("copy", "first"))
    different = (documents.join(bounded_broadcast(materialize(repeated, "repeated-texts")), "copy", "left")
                 .where(F.col("first").isNull() | (F.col("first") == F.col("row"))))
    words = different.select(F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.lower))).alias("term"))
    terms = words.groupBy("term").agg(F.count("*").alias("n_term"))
    total = documents.select("copy").distinct().agg(F.count("*").alias("total"))
    known = F.log(F.col("total") / F.col("n_entity"))
    share = F.log(F.col("total") * F.col("both") / (F.col("n_entity") * F.greatest("n_term", "both"))) / known
    return (together.join(seen, "entity").join(terms, "term").crossJoin(total)
            .select("entity", "term", F.when(known > 0, share).otherwise(F.lit(0.0)).alias("disclosure")))


def private_spans(documents: DataFrame, key: str = "doc_id", generalise: float = GENERALISE) -> DataFrame:
    """``key``, ``row`` (names a row by key and text), ``base`` (patterns) and ``terms`` (revealing words)."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(key, text.alias("text"), F.xxhash64(key, "text").alias("row"), F.xxhash64(text).alias("copy"))
    # The window reaches back to the start of a word, and on to the end of one.
    whole = lambda start, size, edge: F.length(F.regexp_extract(F.substring("text", start, size), edge, 0))
    cut = lambda x: F.greatest(x.start - NEAR, F.lit(0))
    before_at = lambda x: cut(x) - whole(F.greatest(cut(x) - MAX_WORD, F.lit(0)) + 1, F.least(cut(x), F.lit(MAX_WORD)), rf"{_LETTER}+\z")
    after = lambda x: NEAR + whole(x.end + 1 + NEAR, F.lit(MAX_WORD), rf"\A{_LETTER}+")
    near = F.transform("base", lambda x: F.struct(
        x.kind.alias("kind"), x.value.alias("value"), x.end.alias("end"), before_at(x).alias("before_at"),
        F.substring("text", before_at(x) + 1, x.start - before_at(x)).alias("before"),
        F.substring("text", x.end + 1, after(x)).alias("after")))
    found = materialize(rows.withColumn("base", entities(F.col("text"))).select(key, "row", "copy", "base", near.alias("near")),
                        "private-spans")
    neighbours = _neighbours(found.where(F.size("near") > 0))
    strong = revealing_terms(rows, neighbours).where(F.col("disclosure") >= generalise)
    terms = (neighbours.join(strong, ["entity", "term"]).groupBy("row", "start", "end", "value")
             .agg(F.max("disclosure").alias("disclosure"))
             .groupBy("row").agg(F.collect_list(F.struct("start", "end", "value", "disclosure")).alias("terms")))
    return found.drop("near", "copy").join(terms, "row", "left")


def _names(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _all_spans(remove: float) -> Column:
    """Base and term spans in order; the value of a term is what replaces it."""
    kind = lambda t: F.when(t.value.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
    terms = F.transform(F.coalesce("terms", F.array()), lambda t: F.struct(
        t.start.alias("start"), F.lit(len(KINDS)).alias("rank"), t.end.alias("end"), F.lit("term").alias("kind"),
        F.when(t.disclosure >= remove, "").otherwise(kind(t)).alias("value")))
    base = F.transform("base", lambda x: F.struct(
        x.start.alias("start"), x["rank"].alias("rank"), x.end.alias("end"), x.kind.alias("kind"),
        F.concat(F.lit("["), F.upper(x.kind), F.lit("]")).alias("value")))
    return F.array_sort(F.concat(base, terms))


def redact(documents: DataFrame, key: str = "doc_id", remove: float = REMOVE) -> DataFrame:
    """``documents`` with personal data replaced by its kind, and revealing terms generalised or removed.

    Of overlapping spans the first gives the replacement.  Null texts stay null.
    """
    spans = (private_spans(documents, key).withColumn("spans", _all_spans(remove)).where(F.size("spans") > 0)
             .select(F.col("row").alias("_row"), "spans").dropDuplicates(["_row"]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(so_far: Column, x: Column) -> Column:
        kept = F.substring("_text", so_far.at + 1, x.start - so_far.at)
        return F.when(x.start >= so_far.at, F.struct(
            x.end.alias("at"), F.concat(so_far.parts, F.array(kept, x.value)).alias("parts"))).otherwise(
            F.struct(F.greatest(so_far.at, x.end).alias("at"), so_far.parts.alias("parts")))

    clean = F.aggregate("spans", start, cut, lambda x: F.concat(
        F.array_join(x.parts, ""), F.substring("_text", x.at + 1, F.length("_text"))))
    rows = documents.select(F.struct("*").alias("_all"), F.col("text").alias("_text"), F.xxhash64(key, "text").alias("_row"))
    return rows.join(spans, "_row", "left").select(
        *(F.when(F.col("spans").isNotNull(), clean).otherwise(F.col("_text")).alias("text") if c == "text"
          else F.col(f"_all.{c}") for c in documents.columns))


def document_private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data in each document, and all spans that would be redacted."""
    found = private_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kinds = F.transform("base", lambda x: x.kind)
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_names(F.col("base")), 256).alias("base_sha256"),
                        _names(_all_spans(REMOVE)).alias("spans"))
