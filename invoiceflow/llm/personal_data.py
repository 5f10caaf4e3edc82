"""Personal data in texts: fixed forms, and identifiers found by the words around them.

Email and IP addresses, card and phone numbers are found by their form and
checked (range, Luhn digit, number of digits). Keys and passwords are long
words with a digit that stand after the name of a secret and ``=`` or ``:``;
they are added as kind ``secret``. All of these are seeds.

Any other long word with a digit is a possible identifier. What stands around
a seed makes patterns: the last one, two and three words before it, the word on either
side, and the name it is assigned to. Patterns and values form a graph; a
pattern scores by the share of its values that are known or trusted, a value
by its patterns, in turns. Values in patterns that score high enough, with
enough different values, are added as kind ``id``.

Everything runs as DataFrame functions. Positions count characters from 0, the
end exclusive. Null and empty texts have no spans. Repeated rows and ids are
handled row by row; further columns never clash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoiceflow.llm.components import written

#: Forms by kind, in the order in which spans with one start are listed. Possessive
#: quantifiers and the conditions before them keep the search linear in any text.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*FORMS, "id", "secret"]
#: A word of at least eight letters and digits, one digit among them, with single hyphens within.
POSSIBLE = (r"(?<![A-Za-z0-9])(?<![A-Za-z0-9]-)(?=[A-Za-z]*+(?:-[A-Za-z]++)*+-?[0-9])"
            r"[A-Za-z0-9](?:-?[A-Za-z0-9]){7,}+")
#: What stands before the value of a secret.
SECRET = (r"(?i)(?:^|[^a-z])(?:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|private|auth|secret|client)[ _-]?key)"
          r"[\"']?\s*(?:=>|:=|[=:])\s*[\"'`]?$")
#: The name that a value is assigned to.
ASSIGNED = r"([\w-]+)[\"']?\s*(?:=>|:=|[=:])\s*[\"'`]?$"
#: At most three words at the end of a text, with what follows them.
LAST_WORDS = r"(?<!\S)(?:\S++\s++){0,3}+\S*+$"
#: Characters that those words may take; a longer word counts by its end. And matches of one text gathered at a time.
CONTEXT, BLOCK = 200, 256
TURNS, TRUST, VALUES = 3, 0.9, 20


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _matches(text: Column, form: str) -> Column:
    """Start, end, value and the words before and after each match, in order.

    The texts between matches have all that is needed to place them. In the
    words before, ``#`` stands for earlier matches, so that lists have common
    patterns. Matches are gathered in blocks, so that many in one text cost little.
    """
    match = "struct<start:int,end:int,value:string,before:string,after:string>"
    empty, none = F.array().cast(f"array<{match}>"), F.array().cast(f"array<array<{match}>>")

    def add(done: Column, part: Column) -> Column:
        last = done["last"]
        start = F.coalesce(last["end"], F.lit(0)) + F.length(part["gap"])
        before = F.right(F.concat(F.coalesce(F.concat(last["before"], F.lit("#")), F.lit("")), part["gap"]), F.lit(CONTEXT))
        now = F.struct(start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"),
                       F.regexp_extract(before, LAST_WORDS, 0).alias("before"), F.regexp_extract(part["next"], r"^\s{0,9}\S{0,40}", 0).alias("after"))
        full = F.size(done["block"]) >= BLOCK
        return _with(now, lambda m: F.struct(
            F.when(full, F.concat(done["blocks"], F.array(done["block"]))).otherwise(done["blocks"]).alias("blocks"),
            F.when(full, F.array(m)).otherwise(F.concat(done["block"], F.array(m))).alias("block"), m.alias("last")))

    def place(found: Column, between: Column) -> Column:
        parts = F.transform(found, lambda v, i: F.struct(v.alias("value"), F.get(between, i).alias("gap"), F.get(between, i + 1).alias("next")))
        start = F.struct(none.alias("blocks"), empty.alias("block"), F.lit(None).cast(match).alias("last"))
        return F.aggregate(parts, start, add, lambda done: F.flatten(F.concat(done["blocks"], F.array(done["block"]))))

    return _with(F.regexp_extract_all(text, F.lit(form), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, _with(F.split(text, form, -1), lambda between: place(found, between))).otherwise(empty))


def _valid(kind: str, value: Column) -> Column:
    """The check that a match of a kind must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    n = F.length(digits)
    doubled = lambda i: F.substr(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda s, i: s + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    return F.when(n.between(12, 19), total % 10 == 0).otherwise(False)


def _valid_matches(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, FORMS[kind]), lambda m: _valid(kind, m["value"]))


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                                                   m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after")))


def _patterns(before: Column, after: Column) -> Column:
    """The patterns around a match; each has a letter, and tells by its first sign what it is made of."""
    before, after = F.lower(before), F.lower(F.trim(after))
    last = [F.regexp_extract(before, rf"(?:\S+\s+){{{n}}}\S+\s*$", 0) for n in range(3)]
    name = F.regexp_extract(before, ASSIGNED, 1)
    made = F.array(*[F.concat(F.lit(str(n + 1)), words) for n, words in enumerate(last)],
                   F.when((last[0] != "") & (after != ""), F.concat(F.lit("|"), last[0], F.lit("|"), after)), F.concat(F.lit("="), name))
    return F.array_distinct(F.filter(made, lambda p: p.rlike(r"\p{L}")))


def _trusted(mentions: DataFrame) -> DataFrame:
    """Patterns whose values are known or trusted often enough, after a few turns over the graph."""
    edges = mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    values = edges.groupBy("value").agg(F.max("seed").alias("trust"))
    for turn in range(TURNS):
        patterns = edges.join(values, "value").groupBy("pattern").agg(F.avg("trust").alias("score"), F.count("*").alias("values"))
        if turn < TURNS - 1:
            values = (edges.join(patterns, "pattern").groupBy("value")
                      .agg(F.greatest(F.max("seed"), F.avg(F.when(F.col("values") >= VALUES, F.col("score")).otherwise(0))).alias("trust")))
    return patterns.where((F.col("score") >= TRUST) & (F.col("values") >= VALUES)).select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with base and spans: sorted (start, kind, end) of the fixed forms, and of all."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    known = F.concat(*[_spans(k, _valid_matches(text, k)) for k in FORMS])
    found = written(found.select("id", "row", known.alias("known"), _spans("id", _matches(text, POSSIBLE)).alias("possible")), "personal_data")

    # Possible identifiers that overlap none of the fixed forms; one text's matches in order.
    known = F.when(F.col("kind") < KINDS.index("id"), F.struct("start", "end"))
    order = Window.partitionBy("row").orderBy("start", "kind")
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))
    mentions = (found.select("row", F.explode(F.concat("known", "possible")).alias("m")).select("row", "m.*")
                .withColumn("taken", F.max(known["end"]).over(order)).withColumn("next", F.min(known["start"]).over(back))
                .where(known.isNotNull() | ((F.coalesce("taken", F.lit(0)) <= F.col("start")) & (F.coalesce("next", "end") >= F.col("end")))))
    secret = (F.col("kind") == KINDS.index("id")) & F.col("before").rlike(SECRET)
    mentions = written(mentions.select("row", "start", F.when(secret, KINDS.index("secret")).otherwise(F.col("kind")).alias("kind"), "end", "value",
                                       _patterns(F.col("before"), F.col("after")).alias("patterns")), "personal_mentions")
    by_pattern = mentions.select("row", "start", "kind", "end", "value", (F.col("kind") != KINDS.index("id")).cast("double").alias("seed"),
                                 F.explode("patterns").alias("pattern"))
    span = F.struct("start", "kind", "end")
    unseen = by_pattern.where("seed = 0").join(_trusted(by_pattern), "pattern").select("row", span.alias("span"))
    secrets = mentions.where(F.col("kind") == KINDS.index("secret")).select("row", span.alias("span"))
    new = secrets.unionByName(unseen).groupBy("row").agg(F.collect_set("span").alias("new"))  # one text's own spans
    plain = F.transform("known", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    both = found.join(new, "row", "left").withColumn("base", F.array_sort(plain))
    return both.select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", F.coalesce("new", F.array_except("base", "base")))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", F.get(kinds, m["kind"]), m["start"], m["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number of personal data of each kind in every document, and where all of them are."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = F.transform("base", lambda m: m["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
