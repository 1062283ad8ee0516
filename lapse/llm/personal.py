"""Personal data by patterns, and by contexts learned from what the patterns find.

Fixed patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers. Those finds are seeds. The two words before a seed are a lexical
pattern for its kind, such as "reach me at". Patterns and the identifiers that
follow them form a graph, which is scored in rounds: a pattern is worth the
share of its occurrences that lead to trusted identifiers, an identifier as
much as its best pattern. Identifiers that no fixed pattern covers but that
follow a trusted pattern are added.

Everything runs as DataFrame operations. Texts are marked by a regular
expression and split at the marks, so positions are sums of lengths.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.store import write_snapshot

#: Possessive repeats and run starts keep matching linear on any text; they match what the plain forms do.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
_DIGITS = r"[0-9]++(?:[()./-]++[0-9]++)*+"
#: Groups of digits with single spaces between them are one number, if no letter stands before or after them.
_SPACED = rf"[^\x20\x09-\x0D0-9@]*+(?<![\p{{L}}-]){_DIGITS}(?:\)?\x20\(?{_DIGITS}(?=[^\x20\x09-\x0D0-9@\p{{L}}]*+(?:[\x20\x09-\x0D]|\z)))++"
#: Any other run without white space that has a digit or an at sign can be an identifier, without closing punctuation.
_RUN = r"(?=[^\x20\x09-\x0D0-9@]*+[0-9@])[^\x20\x09-\x0D]*[^\x20\x09-\x0D.,;:!?]"
CANDIDATE = rf"(?<![^\x20\x09-\x0D])(?:{_SPACED}|{_RUN})"
ROUNDS = 3
#: Pieces of a text whose positions are added up together (an even number).
GROUP = 64
#: A trusted pattern leads to identifiers at least this often, and to this many different seeds.
TRUST, SUPPORT = 0.5, 5

_MARK = "\x01"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one doubled."""
    digits = F.transform(F.split(F.reverse(_digits(found)), ""), lambda d: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(worth, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return found.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(16, 19) & _luhn(found)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _finds(text: Column, pattern: str) -> Column:
    """Groups of (start, end, found, before): each match, and the text since the match before it.

    Positions are sums of lengths. They are added up group by group, so that
    the arrays that grow while adding stay short, however many matches there are.
    """

    def groups(pieces: Column) -> Column:
        count = F.ceil(F.size(pieces) / GROUP).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.slice(pieces, k * GROUP + 1, GROUP))

    def starts(groups: Column) -> Column:
        sums = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda a, piece: a + F.length(piece)))
        return F.aggregate(sums, F.array(F.lit(0)), lambda a, n: F.array_append(a, F.element_at(a, -1) + n))

    none = F.expr("cast(array() as array<struct<start: int, end: int, found: string, before: string>>)")

    def step(a: Column, piece: Column) -> Column:
        end = a["at"] + F.length(piece)
        one = F.struct(a["at"].alias("start"), end.alias("end"), piece.alias("found"), a["before"].alias("before"))
        return F.struct(
            end.alias("at"), piece.alias("before"), (~a["inside"]).alias("inside"), F.when(a["inside"], F.array_append(a["all"], one)).otherwise(a["all"]).alias("all")
        )

    def matches(group: Column, start: Column) -> Column:  # a group has whole pairs of a text between matches and a match
        begin = F.struct(start.alias("at"), F.lit("").alias("before"), F.lit(False).alias("inside"), none.alias("all"))
        return F.aggregate(group, begin, step, lambda a: a["all"])

    marked = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
    return _bound(_bound(marked, groups), lambda g: F.zip_with(g, F.slice(starts(g), 1, F.size(g)), matches))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, though it may occur in functions called for each element."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind as (kind rank, start, end, found)."""
    found = F.filter(F.flatten(_finds(text, PATTERNS[kind])), lambda m: _valid(kind, m["found"]))
    return F.transform(found, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["found"].alias("found")))


def _context(before: Column) -> Column:
    """The last two words before an identifier, in lower case; null if there are fewer."""
    two = F.regexp_extract(before, r"([^\x20\x09-\x0D]++[\x20\x09-\x0D]++[^\x20\x09-\x0D]++)[\x20\x09-\x0D]++$", 1)
    return F.when(two != "", F.lower(F.regexp_replace(two, r"[\x20\x09-\x0D]+", " ")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) of every row: arrays of (kind, start, end) in characters, end exclusive.

    ``base`` holds the finds of the fixed patterns, ``spans`` those and the
    learned ones, both by kind in the order of KINDS, then by start. Null texts
    are empty. Repeated rows get equal results. The time for a text grows with
    its length, however many identifiers it has.
    """
    spark = docs.sparkSession
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), _MARK, "\x02")
    marked = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id",
        F.concat(*(F.when(F.col("text").rlike("@" if k == "email" else "[0-9]"), _spans(F.col("text"), k)).otherwise(_spans(F.lit(""), k)) for k in KINDS)).alias("seeds"),
        F.when(F.col("text").rlike("[0-9@]"), _finds(F.col("text"), CANDIDATE)).otherwise(_finds(F.lit(""), CANDIDATE)).alias("tokens"),
        F.monotonically_increasing_id().alias("row"),
    )
    places = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = write_snapshot(marked, "personal-data").withColumn("base", places)
    learned = _learn(rows, docs.select(text.alias("text")))
    more = learned.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))
    return rows.join(more, "row", "left").select(F.col("id").alias(id_col), _named(F.col("base")).alias("base"), _named(spans).alias("spans"))


def _named(spans: Column) -> Column:
    """Spans in order, with the names of their kinds."""
    names = F.array(*map(F.lit, KINDS))
    return F.transform(F.array_sort(spans), lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _learn(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """(row, kind, start, end) of identifiers that follow a trusted pattern and no fixed pattern covers."""
    # Each group of candidates takes only the seeds around it along.
    near = F.expr("filter(seeds, s -> s.start < g[size(g) - 1].end AND s.end > g[0].start)")
    groups = rows.select("row", "seeds", F.explode("tokens").alias("g")).where("size(g) > 0").select("row", "g", near.alias("seeds"))
    seed = F.expr("get(filter(seeds, s -> s.start < t.end AND s.end > t.start), 0)")
    seen = groups.select("row", "seeds", F.explode("g").alias("t")).select("row", "t", seed.alias("s")).select(
        "row",
        _context(F.col("t.before")).alias("context"),
        F.lower(F.coalesce("s.found", "t.found")).alias("value"),
        F.col("t.start").alias("start"),
        F.col("t.end").alias("end"),
        F.col("s.kind").alias("seed"),
    ).where("context is not null")
    edges = write_snapshot(seen.groupBy("context", "value").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed")), "pattern-edges")
    # A context that precedes only seeds teaches nothing. Of the others, those that fall short even if every
    # occurrence led to an identifier are out before occurrences are counted in the texts.
    wide = edges.groupBy("context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("values"), F.count("seed").alias("seeds"))
    wide = wide.where((F.col("values") >= SUPPORT) & (F.col("seeds") < F.col("values"))).select("context", "total")
    hopeful = _trusted_contexts(write_snapshot(edges.join(wide, "context"), "pattern-graph"), every_kind=True)
    # Written, so that the join with every word pair of the corpus knows how small this side is.
    patterns = write_snapshot(hopeful.select("context").distinct(), "patterns")
    words = F.split(F.lower("text"), r"[\x20\x09-\x0D]+")
    pairs = texts.select(words.alias("w")).select(F.explode(F.expr("zip_with(w, slice(w, 2, size(w)), (a, b) -> concat(a, ' ', b))")).alias("context"))
    total = pairs.join(patterns, "context").groupBy("context").agg(F.count(F.lit(1)).alias("total"))
    worth = _trusted_contexts(write_snapshot(edges.join(total, "context"), "pattern-graph"))
    return seen.where("seed is null").join(worth, "context").select("row", "kind", "start", "end")


def _trusted_contexts(graph: DataFrame, every_kind: bool = False) -> DataFrame:
    """(context, kind, share) of the patterns that are trusted after ROUNDS of scoring, each with its best kind or with every one."""
    seeds = graph.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    trusted = seeds
    for _ in range(ROUNDS):
        share = F.sum(F.col("n") * F.col("trust")) / F.max("total")
        worth = (
            graph.join(trusted, "value").groupBy("context", "kind").agg(share.alias("share"), F.count(F.lit(1)).alias("support"))
            .where((F.col("share") >= TRUST) & (F.col("support") >= SUPPORT))
        )
        if not every_kind:
            worth = worth.groupBy("context").agg(F.max_by("kind", F.struct("share", -F.col("kind"))).alias("kind"), F.max("share").alias("share"))
        found = graph.join(worth, "context").select("value", F.coalesce("seed", "kind").alias("kind"), F.when(F.col("seed").isNull(), F.col("share")).otherwise(1.0).alias("trust"))
        trusted = found.unionByName(seeds).groupBy("value", "kind").agg(F.max("trust").alias("trust"))
    return worth
