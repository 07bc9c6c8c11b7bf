"""Find personal data, and the terms that give it away.

Addresses, card and phone numbers follow fixed forms. Beyond them, a term that occurs mostly in documents
with one of these values discloses it even when the value is blanked. How much is measured on the whole corpus:
the pointwise mutual information of value and term, as a share of the value's own information. Terms
above one threshold are generalised, above a second one removed. All work is done with SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelife.llm.tables import text_or_empty, tidy, written

_LOCAL = r"[A-Za-z0-9._%+-]"
#: A match starts where a run of its first characters starts, or where the last match ended. Possessive
#: repeats never go back. So a long run costs one pass, and the matches are the same as without both.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Shorter runs of digits are no cards; a match takes the whole run.
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this character holds none of the kind.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
TERM = r"[\p{L}\p{N}]{3,}+"
SPAN = "array<struct<kind:string,start:long,stop:long,value:string>>"


def _luhn(digits: Column) -> Column:
    """True if the number's check digit is right."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _checked(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _placed(kind: str, text: Column, found: Column, pattern: Column | str) -> Column:
    """Spans of the matches ``found``: lengths of matches and of what stands between them add up."""
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["between"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("stop"), part["found"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["found"].isNull(), state["spans"]).otherwise(
            F.array_append(state["spans"], span)).cast(SPAN).alias("spans"))

    parts = F.zip_with(between, found, lambda b, f: F.struct(b.alias("between"), f.alias("found")))
    return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(F.aggregate(parts, start, add, lambda s: s["spans"]))


def base_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text and for each kind an array of its spans, in order."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    none = F.array().cast("array<string>")
    found = texts.select("*", *(
        (F.when(F.instr("text", SIGNS[k]) > 0, F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none)
         if k in SIGNS else F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(k)
        for k, p in PATTERNS.items()
    ))
    return found.select("doc_id", "text", *(
        _checked(k, _placed(k, F.col("text"), F.col(k), p)).alias(k)
        for k, p in PATTERNS.items()
    ))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of each span, so that all else keeps its position."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        at = state["at"]
        begin, end = F.greatest(at, s["start"]), F.greatest(at, s["stop"])
        kept = text.substr((at + 1).cast("int"), (begin - at).cast("int"))
        return F.struct(end.alias("at"), F.concat(state["out"], kept, F.repeat(F.lit(" "), (end - begin).cast("int"))).alias("out"))

    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))))
    rest = lambda s: F.concat(s["out"], text.substr((s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(places, start, add, rest))


def disclosing_terms(base: DataFrame, least_documents: int, threshold: float) -> DataFrame:
    """(term, disclosure) of terms that give a value away, with the most that a term says about any value.

    ``base`` has row, values and words, the distinct forms of terms outside the values. Value and term
    must meet in ``least_documents`` documents, as a rare word beside a rare value says nothing.
    """
    words = F.array_distinct(F.transform("words", F.lower))
    held = base.select("row", F.explode("values").alias("value"))
    # Rarer values can't meet a term often enough.
    with_value = written(
        held.groupBy("value").agg(F.count(F.lit(1)).alias("of_value")).where(F.col("of_value") >= least_documents),
        "values",
    )
    holders = written(held.join(with_value.select("value"), "value"), "values-of-documents")
    together = written(
        holders.join(base.select("row", words.alias("terms")), "row").select("value", F.explode("terms").alias("term"))
        .groupBy("value", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= least_documents),
        "terms-beside-values",
    )
    terms = written(together.select("term").distinct(), "terms")
    # Counted before the join, so that it sees each term once however common it is.
    with_term = base.select(F.explode(words).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("of_term")
    ).join(terms, "term")
    n = F.lit(float(max(2, base.count())))
    information = F.log(n / F.col("of_value"))
    shared = F.log(n * F.col("both") / F.col("of_value") / F.col("of_term"))
    return written(
        together.join(with_value, "value").join(with_term, "term")
        .select("term", F.try_divide(shared, information).alias("disclosure"))
        .where(F.col("disclosure") >= threshold).groupBy("term").agg(F.max("disclosure").alias("disclosure")),
        "disclosing-terms",
    )


@tidy
def find(docs: DataFrame, least_documents: int = 5, generalise: float = 0.7, remove: float = 0.9) -> DataFrame:
    """doc_id, the spans of each kind and ``terms``: the spans of disclosing terms.

    A term discloses a value if documents with the value hold it and few others do, wherever it stands.
    It is then marked in all documents, also in those without the value. Its kind is ``term`` if it is to
    be generalised and ``secret`` if it is to be removed. A NULL or empty text has no spans. An empty
    table gives an empty result, and columns beyond doc_id and text are ignored.
    """
    kinds = list(PATTERNS)
    located = base_spans(docs).withColumn("spans", F.concat(*kinds))
    values = F.array_distinct(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"]))))
    rest = located.select("doc_id", *kinds, values.alias("values"), _blanked(F.col("text"), F.col("spans")).alias("rest"))
    words = F.array_distinct(F.regexp_extract_all("rest", F.lit(TERM), F.lit(0)))
    base = written(rest.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    telling = disclosing_terms(base.withColumn("words", words), least_documents, generalise)
    kind = F.when(F.col("disclosure") >= remove, "secret").otherwise("term")
    marks = written(
        base.select("row", F.explode(words).alias("form")).withColumn("term", F.lower("form"))
        .join(telling.select("term", kind.alias("kind")), "term")
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("form", "kind"))).alias("marks")),
        "terms-of-documents",
    )
    # Only whole terms count, not the same letters inside a longer one.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.map_keys("marks"), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    marked = base.join(marks, "row").withColumn("pattern", pattern).withColumn(
        "found", F.regexp_extract_all("rest", F.col("pattern"), F.lit(0)))
    placed = marked.select("row", "marks", _placed("term", F.col("rest"), F.col("found"), F.col("pattern")).alias("terms"))
    terms = placed.select("row", F.transform("terms", lambda t: F.struct(
        F.element_at("marks", t["value"]).alias("kind"), t["start"].alias("start"), t["stop"].alias("stop"),
        F.lower(t["value"]).alias("value"))).alias("terms"))
    return base.select("row", "doc_id", *kinds).join(written(terms, "term-spans"), "row", "left").select(
        "doc_id", *kinds, F.coalesce("terms", F.array()).cast(SPAN).alias("terms"))


def span_table(found: DataFrame) -> DataFrame:
    """Counts for each kind, the digest of the base spans, and all spans as text."""
    kinds = list(PATTERNS)
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(text(F.concat(*kinds)), 256).alias("base_sha256"),
        text(F.concat(*kinds, F.sort_array("terms"))).alias("spans"),
    )


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id and the text with each span replaced by its kind in brackets, secrets by nothing.

    Of overlapping spans the first one counts.
    """
    spans = F.array_sort(F.transform(F.concat(*PATTERNS, "terms"), lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    joined = docs.select("doc_id", text_or_empty().alias("text")).join(
        found.select("doc_id", spans.cast("array<struct<start:long,stop:long,kind:string>>").alias("spans")), "doc_id")
    text = F.col("text")

    def add(state: Column, s: Column) -> Column:
        kept = text.substr((state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        mark = F.when(s["kind"] == "secret", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        inside = s["start"] < state["at"]
        return F.struct(F.when(inside, state["at"]).otherwise(s["stop"]).alias("at"),
                        F.when(inside, state["out"]).otherwise(F.concat(state["out"], kept, mark)).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], text.substr((s["at"] + 1).cast("int"), F.length(text)))
    return joined.select("doc_id", F.aggregate("spans", start, add, rest).alias("text"))
