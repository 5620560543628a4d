"""Personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A word that
stands near such an entity can reveal it even after the entity itself is blanked. How far it
does is measured over the whole corpus, as pointwise mutual information of word and entity,
relative to the information in the entity: 0 if the word says nothing of it, near 1 if the
word occurs nowhere else. Rare entities are judged too, by smoothed counts and together with
others of their mail domain or number range. Words over the threshold are removed along with
the entities, wherever they stand in a document that holds the entity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import tables
from tabloom.llm.tables import let

#: Patterns by kind. Possessive quantifiers and the look-behind only spare the matcher useless retries.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a removed span leaves behind.
MASKS = {**{kind: f"[{kind.upper()}]" for kind in PATTERNS}, "term": "[REMOVED]"}
#: Characters on each side of an entity that count as near, the least letters of a revealing word, and the threshold.
NEAR, LEAST_LETTERS, DISCLOSURE = 60, 4, 0.9
#: Documents that a word is taken to have besides those counted, with entities as usual there: little evidence tells less.
PRIOR = 0.5
#: Elements that are merged at once, and characters that are looked through to reach a place in a text.
BLOCK, SHEET = 64, 1024
LETTER = r"[\p{L}\p{M}\p{N}]"
WORD = rf"(?<!{LETTER})[\p{{L}}\p{{M}}]{{{LEAST_LETTERS},}}+(?!\p{{N}})"


def earlier(values: Column, merge: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each element of an array of numbers, what ``merge`` makes of those before it, starting from 0.

    Blocks are merged first and then their results, so that no array grows by one element
    for each of very many.
    """
    none = F.struct(F.lit(0).alias("total"), F.expr("array()").cast("array<int>").alias("totals"))
    step = lambda done, x: F.struct(merge(done["total"], x).alias("total"), F.concat(done["totals"], F.array(done["total"])).alias("totals"))
    inside = lambda part: F.aggregate(part, none, step, lambda done: done["totals"])
    if not levels:
        return inside(values)
    count = F.floor((F.size(values) - 1) / BLOCK).cast("int")
    parts = F.transform(F.sequence(F.lit(0), count), lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))

    def spread(parts: Column) -> Column:
        starts = earlier(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), merge)), merge, levels - 1)
        return F.flatten(F.zip_with(parts, starts, lambda part, start: F.transform(inside(part), lambda x: merge(start, x))))

    return let(parts, spread)


def spans(text: Column, pattern: str | Column) -> Column:
    """Matches of a pattern, leftmost first and without overlap: an array of (start, end, value) in code points."""
    none = F.expr("array()").cast("array<struct<start:int,end:int,value:string>>")

    def placed(both: Column) -> Column:
        steps = F.zip_with(both["values"], F.slice(both["between"], F.lit(1), F.size(both["values"])), lambda value, gap: F.length(value) + F.length(gap))
        span = lambda at, i: F.struct(
            (at + F.length(both["between"][i])).alias("start"),
            (at + F.length(both["between"][i]) + F.length(both["values"][i])).alias("end"),
            both["values"][i].alias("value"),
        )
        return F.transform(earlier(steps, lambda a, b: a + b), span)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = lambda values: F.struct(values.alias("values"), F.split(text, pattern, -1).alias("between"))
    return let(matches, lambda values: F.when(F.size(values) == 0, none).otherwise(let(both(values), placed)))


def sheets(text: Column) -> Column:
    """The text in pieces of ``SHEET`` characters, so that a place far into it is found at once."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SHEET}}}"), F.lit(0))


def between(pieces: Column, start: Column, end: Column) -> Column:
    """The characters of a text, given by its sheets, from a place up to another."""
    first = F.floor(start / SHEET).cast("int")
    covering = F.slice(pieces, first + 1, F.floor(end / SHEET).cast("int") - first + 1)
    return F.substring(F.array_join(covering, ""), start - first * SHEET + 1, F.greatest(end - start, F.lit(0)))


def replaced(text: Column, cuts: Column, substitute: Callable[[Column, Column], Column]) -> Column:
    """The text with each of some sorted spans replaced by ``substitute(span, end of all earlier spans)``."""

    def joined(pieces: Column) -> Column:
        ends = F.transform(F.concat(cuts, F.array(cuts[0])), lambda s: s["end"])  # the last element only makes room for the rest of the text
        piece = lambda s, at: F.concat(between(pieces, at, F.greatest(at, s["start"])), substitute(s, at))
        body = lambda ats: F.array_join(F.zip_with(cuts, F.slice(ats, F.lit(1), F.size(cuts)), piece), "")
        return let(earlier(ends, lambda a, b: F.greatest(a, b)), lambda ats: F.concat(body(ats), between(pieces, ats[F.size(cuts)], F.length(text))))

    return F.when(F.size(cuts) == 0, text).otherwise(let(sheets(text), joined))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the checksum of payment cards."""

    def weigh(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(number), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), weigh) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    many = F.length(digits(value))
    return many.between(9, 15) if kind == "phone" else F.when(many.between(13, 19), luhn(digits(value))).otherwise(False)


def entities(docs: DataFrame) -> DataFrame:
    """(doc_id, text, entities): the valid matches as an array of (kind, start, end, value), by kind, then start."""
    each = [
        F.transform(
            F.filter(spans(F.col("text"), pattern), lambda s: valid(kind, s["value"])),
            lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")),
        )
        for kind, pattern in PATTERNS.items()
    ]
    return tables.texts(docs).select("doc_id", "text", F.concat(*each).alias("entities"))


def blanked(text: Column, found: Column) -> Column:
    """The text with every entity replaced by as many spaces, so that places stay the same."""
    cuts = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    gap = lambda s, at: F.repeat(F.lit(" "), s["end"] - F.greatest(at, s["start"]))
    return let(cuts, lambda cuts: replaced(text, cuts, gap))


def subjects(entity: Column) -> Column:
    """What a word can reveal of an entity: its value, and the mail domain, network, card issuer or dialling code it shares with others.

    The kind alone is none of them, since the mask shows it anyway.
    """
    value, kind = entity["value"], entity["kind"]
    group = (
        F.when(kind == "email", F.lower(F.substring_index(value, "@", -1)))
        .when(kind == "ip", F.substring_index(value, ".", 2))
        .otherwise(F.substring(digits(value), 1, 6))
    )
    return F.array(F.concat(kind, F.lit(":"), value), F.concat(kind, F.lit(" of "), group))


def company(holders: DataFrame) -> DataFrame:
    """(doc_id, subject, term): the whole words near each entity, the entities themselves left out."""

    def words(e: Column, pieces: Column, length: Column) -> Column:
        # one character more on each side tells whether the outermost words are whole
        end = F.least(e["end"] + NEAR + 1, length)
        near = between(pieces, F.greatest(F.lit(0), e["start"] - NEAR - 1), end)
        near = F.when(e["start"] > NEAR, F.regexp_replace(near, rf"\A{LETTER}+", "")).otherwise(near)
        near = F.when(length >= e["end"] + NEAR + 1, F.regexp_replace(near, rf"(?<!{LETTER}){LETTER}++\z", "")).otherwise(near)
        return F.struct(subjects(e).alias("subjects"), F.array_distinct(F.regexp_extract_all(F.lower(near), F.lit(WORD), F.lit(0))).alias("terms"))

    # the text stays behind before entities get rows of their own
    within = lambda pieces, length: F.transform("entities", lambda e: words(e, pieces, length))
    each = let(sheets(F.col("text")), lambda pieces: let(F.length("text"), lambda length: within(pieces, length)))
    found = holders.select("doc_id", each.alias("found")).select("doc_id", F.explode("found").alias("e"))
    terms = found.select("doc_id", F.col("e.subjects").alias("subjects"), F.explode("e.terms").alias("term"))
    return terms.select("doc_id", F.explode("subjects").alias("subject"), "term").distinct()


def revealing_words(found: DataFrame) -> DataFrame:
    """(doc_id, forms): the words of each document that disclose an entity in it beyond the threshold, as they are spelt there.

    A word is judged by the company it keeps near entities, and listed for every document that
    holds the entity, wherever it stands. Document counts of words cover the whole corpus and
    are combined before the shuffle, so that a word in every document costs no more than a rare one.
    """
    holders = tables.written(found.where("size(entities) > 0").select("doc_id", "entities", blanked(F.col("text"), F.col("entities")).alias("text")))
    near = tables.written(company(holders))
    total = F.lit(found.select("doc_id").count())
    held = holders.select("doc_id", F.explode("entities").alias("e")).select("doc_id", F.explode(subjects(F.col("e"))).alias("subject")).distinct()
    known = held.groupBy("subject").agg(F.count("*").alias("n_subject"))
    pairs = near.groupBy("subject", "term").agg(F.count("*").alias("n_both")).join(known, "subject").withColumn("word", F.xxhash64("term"))
    everywhere = (
        found.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
        .groupBy(F.xxhash64("term").alias("word"))
        .agg(F.count("*").alias("n_term"))
    )
    usual = F.col("n_subject") / total
    given = (F.col("n_both") + PRIOR * usual) / (F.col("n_term") + PRIOR)
    told = pairs.join(everywhere, "word").where((given > usual) & (F.log(given / usual) >= -DISCLOSURE * F.log(usual))).select("subject", "term")
    spelt = holders.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("form")).withColumn("term", F.lower("form"))
    return spelt.join(told, "term").join(held, ["doc_id", "subject"]).groupBy("doc_id").agg(F.collect_set("form").alias("forms"))


def sanitise(docs: DataFrame) -> DataFrame:
    """(doc_id, entities, terms, clean): what was found in each document, and its text without it.

    Arrays hold (kind, start, end, value) and (start, end), in code points. A null text is
    empty; rows without a doc_id are left out; repeated rows get the same findings each.
    """
    found = entities(docs)
    both = found.join(revealing_words(found), "doc_id", "left")
    listed = F.concat(F.lit(rf"(?<!{LETTER})(?:"), F.array_join("forms", "|"), F.lit(rf")(?!{LETTER})"))
    places = F.transform(spans(blanked(F.col("text"), F.col("entities")), listed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    none = F.expr("array()").cast("array<struct<start:int,end:int>>")
    both = both.withColumn("terms", F.when(F.col("forms").isNull(), none).otherwise(places))
    return both.select("doc_id", "entities", "terms", masked(F.col("text"), F.col("entities"), F.col("terms")).alias("clean"))


def masked(text: Column, found: Column, terms: Column) -> Column:
    """The text with each span replaced by the mask of its kind; of overlapping spans, the first one's mask stands."""
    cut = lambda s, kind: F.struct(s["start"].alias("start"), s["end"].alias("end"), kind.alias("kind"))
    cuts = F.array_sort(F.concat(F.transform(found, lambda s: cut(s, s["kind"])), F.transform(terms, lambda s: cut(s, F.lit("term")))))
    mask = F.create_map(*(F.lit(x) for pair in MASKS.items() for x in pair))

    label = lambda s, at: F.when(s["start"] >= at, mask[s["kind"]]).otherwise("")
    return let(cuts, lambda cuts: replaced(text, cuts, label))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data and revealing words in the whole documents table."""
    done = sanitise(tables.read(spark, folder, "documents"))
    listed = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.array_join(F.transform("entities", listed), ",")
    terms = F.array_join(F.transform("terms", lambda s: F.concat_ws(":", F.lit("term"), s["start"], s["end"])), ",")
    return done.select(
        "doc_id",
        *(F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(base, 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(terms, F.lit(""))).alias("spans"),
        F.size("terms").cast("long").alias("n_terms"),
        F.sha2("clean", 256).alias("clean_sha256"),
    )
