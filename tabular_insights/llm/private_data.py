"""Find and remove personal data, and the terms that would give it away.

Addresses, card and phone numbers are found by pattern. Each value is a protected entity, and the
corpus tells how strongly a term reveals it: the pointwise mutual information of term and entity,
less a discount for few texts, as a share of the entity's own information content. In documents
with the entity, terms above one threshold are replaced by a general word, and those above a
higher one are removed. Everything is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.common import whole_text

#: Possessive repeats and the tests in front find the leftmost longest matches in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TERM = "term"
#: A text without these has no match.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
#: Terms occur with an entity up to so many code points from it.
CONTEXT = 50
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_GAP = r"[^\p{L}\p{N}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def share(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), share), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern counts."""
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits) <= 19, _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _cut(text: Column, pattern: str) -> tuple[Column, Column]:
    """The text around the matches of a pattern, and the matches."""
    return F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _holds(text: Column, kind: str) -> Column:
    return text.contains(_SIGNS[kind]) if kind in _SIGNS else text.rlike("[0-9]{2}|[0-9][ -][0-9]")


def find_spans(text: Column, kind: str) -> Column:
    """Matches of a kind as an array of (start, kind_no, end, value), in code points, end exclusive."""
    around, matches = _cut(text, PATTERNS[kind])
    empty = F.array().cast("array<struct<start:int,kind_no:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(around, F.lit(1), F.size(matches)), matches, lambda b, m: F.struct(b.alias("before"), m.alias("value")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(_holds(text, kind), F.filter(spans, lambda s: is_valid(kind, s["value"]))).otherwise(empty)


def base_spans(text: Column) -> Column:
    """Matches of all kinds in the order of the text, as ``find_spans`` gives them."""
    return F.array_sort(F.concat(*[find_spans(text, kind) for kind in KINDS]))


def _entity(span: Column) -> Column:
    """The value that a span protects, whatever way it is written."""
    value = F.when(span["kind_no"] == KINDS.index("email"), F.lower(span["value"])).when(
        span["kind_no"] == KINDS.index("ip"), span["value"]
    ).otherwise(_digits(span["value"]))
    return F.concat_ws(":", span["kind_no"], value)


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text) and the array ``base`` of spans found by pattern.

    One row for every row of ``docs`` (doc_id, text); a null text is empty. ``text`` is kept where
    there are spans, so that later steps needn't move all texts to look at these.
    """
    rows = docs.select("doc_id", whole_text().alias("text"))
    found = rows.select("doc_id", F.xxhash64("text").alias("text_id"), base_spans(F.col("text")).alias("base"), "text")
    return reliable_checkpoint(found.withColumn("text", F.when(F.size("base") > 0, F.col("text"))))


def _around(text: Column, span: Column) -> Column:
    """What stands within ``CONTEXT`` code points of a span, without words that this cuts in two."""
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(CONTEXT))
    before = F.when(span["start"] > CONTEXT, F.regexp_replace(before, r"^[\p{L}\p{N}]+", "")).otherwise(before)
    after = F.when(F.length(text) > span["end"] + CONTEXT, F.regexp_replace(after, r"[\p{L}\p{N}]+$", "")).otherwise(after)
    return F.concat_ws(" ", before, after)


def revealing_terms(docs: DataFrame, found: DataFrame, generalise: float = 0.75, remove: float = 0.95) -> DataFrame:
    """Terms that reveal an entity of their document: doc_id, text_id, term and ``removed``.

    ``found`` comes from ``find_private_data(docs)``. Every entity takes part. A term occurs with an
    entity where it stands within ``CONTEXT`` code points of it; what a text says elsewhere doesn't
    count, so a rare word is no reason by itself to hide it. A term that ``t`` different texts have
    beside an entity counts for 1 / t² nats less: one text alone is weak evidence, and from about
    five on the discount hardly matters. Counts cover every document. Terms are runs of letters
    and digits in lower case. Null texts, and rows without personal data, have no such terms.
    """
    holding = found.where(F.size("base") > 0)
    # Copies of a text have the same terms and entities, so one of them stands for all.
    texts = holding.groupBy("text_id").agg(F.count("*").alias("copies"), F.first(F.struct("base", "text")).alias("one"))
    beside = F.transform("one.base", lambda s: F.struct(_entity(s).alias("entity"), F.lower(_around(F.col("one.text"), s)).alias("around")))
    entities = reliable_checkpoint(texts.select("text_id", "copies", F.explode(beside).alias("held")).select("text_id", "copies", "held.*"))
    known = entities.select("text_id", "copies", "entity").distinct().groupBy("entity").agg(F.sum("copies").alias("entity_docs"))
    together = entities.select("text_id", "copies", "entity", F.explode(F.split("around", _GAP)).alias("term")).where("term != ''").distinct()
    joint = together.groupBy("entity", "term").agg(F.sum("copies").alias("joint"), F.count("*").alias("n_texts"))
    terms = docs.select(F.explode(F.array_distinct(F.split(F.lower(whole_text()), _GAP))).alias("term"))
    spread = terms.groupBy("term").agg(F.count("*").alias("term_docs"))
    n = F.lit(found.count())
    shared = F.log(n * F.col("joint") / (F.col("entity_docs") * F.col("term_docs"))) - 1 / (F.col("n_texts") * F.col("n_texts"))
    # Nothing reveals an entity that all documents hold: its information content is zero.
    shown = F.try_divide(shared, F.log(n / F.col("entity_docs")))
    revealing = joint.join(known, "entity").join(spread, "term").withColumn("shown", shown)
    revealing = revealing.where(F.col("shown") >= generalise).select("entity", "term", "shown")
    by_text = together.join(revealing, ["entity", "term"]).groupBy("text_id", "term").agg((F.max("shown") >= remove).alias("removed"))
    return holding.select("doc_id", "text_id").distinct().join(by_text, "text_id").select("doc_id", "text_id", "term", "removed")


def term_spans(found: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the revealing terms stand in the texts that ``find_private_data`` kept.

    Returns doc_id, text_id and an array of (start, end). Rows without terms are left out.
    """
    rows = found.where("text is not null").select("doc_id", "text_id", "text")
    rows = rows.join(terms.select("doc_id", "text_id").distinct(), ["doc_id", "text_id"], "left_semi").distinct()
    pieces = F.arrays_zip(F.split("text", _GAP, -1).alias("word"), F.regexp_extract_all("text", F.lit(_GAP), F.lit(0)).alias("gap"))
    words = rows.select("doc_id", "text_id", F.posexplode(pieces).alias("position", "piece"))
    length = F.length("piece.word") + F.coalesce(F.length("piece.gap"), F.lit(0))
    before = Window.partitionBy("doc_id", "text_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    words = words.select("doc_id", "text_id", F.col("piece.word").alias("word"), (F.sum(length).over(before) - length).cast("int").alias("start"))
    words = words.withColumn("term", F.lower("word")).join(terms, ["doc_id", "text_id", "term"])
    span = F.struct("start", (F.col("start") + F.length("word")).alias("end"))
    return words.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(span)).alias("terms"))


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``terms``, the spans to hide, for every row of ``docs`` (doc_id, text).

    ``base`` has the personal data found by pattern; ``terms`` the words that reveal it and stand
    outside of it. A null text is empty and has no spans. Repeated rows are each answered; rows
    with a null doc_id get base spans only. Other columns are ignored.
    """
    found = find_private_data(docs)
    terms = term_spans(found, reliable_checkpoint(revealing_terms(docs, found)))
    outside = F.filter("terms", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.join(terms, ["doc_id", "text_id"], "left").select("doc_id", "base", F.coalesce(outside, none).alias("terms"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms taken out of ``text``; other columns stay.

    Personal data becomes the name of its kind in brackets, and matches that overlap become one. A revealing term becomes ``[TERM]``,
    or nothing if it says as much as the entity itself. A null text stays null.
    """
    terms = revealing_terms(docs, find_private_data(docs))
    # Names that no column of docs has.
    ending = "_" * (1 + max(map(len, docs.columns)))
    of_doc, of_text, hidden, spans, pieces = (name + ending for name in ("doc", "text", "hidden", "spans", "pieces"))
    by_doc = terms.groupBy(F.col("doc_id").alias(of_doc), F.col("text_id").alias(of_text)).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "removed"))).alias(hidden)
    )
    # One step after the other, so that no step's expression is repeated inside the next.
    result = docs.join(by_doc, (F.col("doc_id") == F.col(of_doc)) & (F.xxhash64("text") == F.col(of_text)), "left")
    result = result.withColumn(spans, base_spans(F.col("text")))
    result = result.withColumn(pieces, _pieces(F.col("text"), F.col(spans)))
    clean = F.transform(pieces, lambda p: F.concat(_without_terms(p["before"], F.col(hidden)), p["mark"]))
    changed = (F.size(spans) > 0) | F.col(hidden).isNotNull()
    return result.withColumn("text", F.when(changed, F.array_join(clean, "")).otherwise(F.col("text"))).select(docs.columns)


def _pieces(text: Column, spans: Column) -> Column:
    """The text as an array of (before, mark), where marks stand for the spans, given in order.

    Spans that overlap become one, named after the first. The last piece has an empty mark.
    """
    marks = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    none = F.array().cast("array<struct<before:string,mark:string>>")

    def piece(before: Column, mark: Column) -> Column:
        return F.array(F.struct(before.alias("before"), mark.alias("mark")))

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.when(span["start"] >= state["at"], piece(before, marks[span["kind_no"]])).otherwise(none)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["pieces"], new).alias("pieces"))

    def close(state: Column) -> Column:
        return F.concat(state["pieces"], piece(F.substring(text, state["at"] + 1, F.length(text)), F.lit("")))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), none.alias("pieces")), add, close)


def _without_terms(text: Column, hidden: Column) -> Column:
    """The text without the words that are keys of ``hidden``, if that isn't null."""

    def rejoin(word: Column, gap: Column) -> Column:
        removed = hidden[F.lower(word)]
        return F.concat(F.when(removed.isNull(), word).when(removed, "").otherwise(f"[{TERM.upper()}]"), F.coalesce(gap, F.lit("")))

    around, gaps = _cut(text, _GAP)
    return F.when(hidden.isNull(), text).otherwise(F.array_join(F.zip_with(around, gaps, rejoin), ""))
