"""Finding personal data with plain patterns and with contexts learned from what those find.

E-mail addresses, IP addresses, payment cards and phone numbers come from fixed
patterns.  They seed a bootstrap: every token with a digit or an at sign is an
instance, and the words around it are its patterns, whatever the token looks
like.  Digit groups in a row are one instance.  Over a few rounds a pattern is trusted as far as its instances are, and an
instance as far as its best pattern.  Tokens under patterns that stay trusted are
identifiers too, even where no fixed pattern fits them.

Short numbers and plain words are often something else ("phone 2 times", "phone
call").  They pass no belief on, and are identifiers only under patterns that
stay trusted with them counted in.

Everything is built from DataFrame functions.  Spans are code points, end
exclusive.  A null text has none.  Rows are told apart by a stored key, so ids may
be null or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.relational import checked_broadcast
from sparkmill.sources.tables import materialize, read_table

KINDS = ("email", "ip", "card", "phone", "id")
ROUNDS = 3
TRUST = 0.8
SUPPORT = 5
LONG, SHORT, PLAIN = 0, 1, 2
# Words under a pattern are counted in these shares, one in so many, so that common patterns drop out early.
SHARES = (64, 8, 1)
LONG_DIGITS = 5

# Possessive repeats and a look at the character before keep each scan linear on long runs; \G lets a match
# begin where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Digit groups joined by single blanks or dashes are one token; so is an account number that starts with a country code.
GROUP = r"[+(]*+[0-9]++(?:[)./-]++[0-9]++)*+\)?+(?![^\s\p{P}]|\p{P}++[^\s\p{P}])"
ACCOUNT = r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+(?![^\s\p{P}])"
NUMBERED = rf"(?<!\S)(?:{ACCOUNT}|{GROUP}(?:(?: | ?- ?){GROUP})*+|[^\s0-9@]*+[0-9@]\S*+)"
IP_PART = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"


def occurrences(text: Column, pattern: str) -> Column:
    """All matches in order: ``start``, ``stop``, ``found`` and ``before``, the text since the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("before"))
    none = F.expr("struct(0 AS at, CAST(array() AS array<struct<start: int, stop: int, found: string, before: string>>) AS all)")

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["before"])
        stop = start + F.length(pair["found"])
        one = F.struct(start.alias("start"), stop.alias("stop"), pair["found"].alias("found"), pair["before"].alias("before"))
        return F.struct(stop.alias("at"), F.concat(acc["all"], F.array(one)).alias("all"))

    return F.aggregate(pairs, none, add, lambda acc: acc["all"])


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit for the others."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def is_card(found: Column) -> Column:
    return F.when(F.length(digits(found)).between(16, 19), passes_luhn(digits(found))).otherwise(False)


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by kind and then by start: an array of ``kind``, ``start`` and ``stop``."""
    numbered = text.rlike("[0-9]")
    rules = (("email", EMAIL, text.contains("@"), lambda x: F.lit(True)),
             ("ip", IP, numbered, lambda x: F.forall(F.split(x, r"\."), lambda part: part.rlike(IP_PART))),
             ("card", CARD, numbered, is_card),
             ("phone", PHONE, text.contains("+"), lambda x: F.length(digits(x)).between(8, 15)))
    empty = F.expr("CAST(array() AS array<struct<kind: string, start: int, stop: int>>)")

    def of_kind(kind: str, pattern: str, possible: Column, valid: Callable[[Column], Column]) -> Column:
        kept = F.filter(occurrences(text, pattern), lambda m: valid(m["found"]))
        return F.when(possible, F.transform(kept, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))).otherwise(empty)

    return F.concat(*(of_kind(*rule) for rule in rules))


def contexts(second: Column, first: Column, after: Column) -> Column:
    """The patterns of a token between ``second first`` and ``after``: one or two words before it, and one on each side.

    All begin with ``first`` and a tab, which no word holds.  Those that lack a word are null.
    """
    return F.array(F.when(first != "", F.concat(first, F.lit("\t"))),
                   F.when(second != "", F.concat(first, F.lit("\t"), second)),
                   F.when(after != "", F.concat(first, F.lit("\t\t"), after)))


def instances(text: Column, numbered: Column, base: Column) -> Column:
    """Describe ``numbered``, the occurrences of tokens with a digit or an at sign.

    Each has its span, token, class, patterns, whether a fixed pattern hits it (``seed``), and whether it has digits that
    the fixed patterns leave, or is not hit at all (``open``).
    """
    def part(k: Column, name: str) -> Column:
        return F.when(k >= 0, F.coalesce(F.get(numbered, k)[name], F.lit(""))).otherwise("")

    def surround(m: Column, k: Column) -> Column:
        before = F.reverse(F.concat(part(k - 2, "found"), part(k - 1, "before"), part(k - 1, "found"), m["before"]))
        rest = F.when(k + 1 < F.size(numbered), F.concat(part(k + 1, "before"), part(k + 1, "found"))).otherwise(
            F.substring(text, m["stop"] + 1, F.length(text)))
        return F.struct(m["start"].alias("start"), m["stop"].alias("stop"), m["found"].alias("found"),
                        F.split(F.lower(F.reverse(F.regexp_extract(before, r"^\s++\S++(?:\s++\S++)?+", 0))), r"\s+").alias("words"),
                        F.lower(F.regexp_extract(rest, r"^\S*+\s++(\S++)", 1)).alias("after"))

    def describe(m: Column) -> Column:
        hits = F.filter(base, lambda b: (b["start"] < m["stop"]) & (b["stop"] > m["start"]))
        taken = F.aggregate(hits, F.lit(0), lambda n, b: n + F.length(digits(F.substring(
            text, F.greatest(b["start"], m["start"]) + 1, F.least(b["stop"], m["stop"]) - F.greatest(b["start"], m["start"])))))
        left = F.length(digits(m["found"])) > taken
        long = m["found"].contains("@") | (F.length(digits(m["found"])) >= LONG_DIGITS)
        return F.struct(m["start"].alias("start"), m["stop"].alias("stop"), m["found"].alias("token"),
                        F.when(long, LONG).otherwise(SHORT).alias("class"),
                        contexts(F.coalesce(F.get(m["words"], F.size(m["words"]) - 3), F.lit("")),
                                 F.coalesce(F.get(m["words"], F.size(m["words"]) - 2), F.lit("")), m["after"]).alias("patterns"),
                        (F.size(hits) > 0).alias("seed"), ((F.size(hits) == 0) | left).alias("open"))

    return F.transform(F.transform(numbered, surround), describe)


def trusted_patterns(tokens: DataFrame, rounds: int, trust: float, support: int) -> DataFrame:
    """Patterns whose distinct long instances are believed to be personal data.

    Takes ``pattern``, ``token``, ``class`` and ``seed``.  Returns ``pattern``, ``weight`` (how many instances are
    believed), and ``short`` (how many distinct ones have a digit or an at sign).
    """
    links = tokens.groupBy("pattern", "token").agg(F.min("class").alias("class"), F.max(F.col("seed").cast("double")).alias("seed"))
    links = materialize(links, "contexts")
    long = links.where(F.col("class") == LONG).drop("class")
    scored = long.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("belief"), F.sum("score").alias("weight"))
        patterns = patterns.where(F.col("weight") >= support)
        found = long.join(patterns, "pattern").groupBy("token").agg(F.max("belief").alias("belief"))
        scored = long.join(found, "token", "left").withColumn(
            "score", F.greatest("seed", F.when(F.col("belief") >= trust, F.col("belief")).otherwise(0.0)))
        scored = scored.select("pattern", "token", "seed", "score")
    trusted = materialize(patterns.where(F.col("belief") >= trust).select("pattern", "weight"), "trusted")
    return materialize(links.join(trusted, "pattern").groupBy("pattern", "weight").agg(F.count("*").alias("short")), "trusted")


def plain_words(rows: DataFrame, patterns: DataFrame, share: int = 1) -> DataFrame:
    """Words without digit or at sign under ``patterns``: ``key``, ``at`` (the word's place in the text), ``word``, ``pattern``.

    With a ``share``, only one in so many distinct words, chosen by hash.
    """
    padded = F.concat(F.array(F.lit(""), F.lit("")), F.split(F.lower("text"), r"\s+"), F.array(F.lit("")))
    rows = rows.select("key", padded.alias("words"))
    n = F.size("words") - 3
    around = [F.slice("words", k + 1, n).alias(name) for k, name in enumerate(("second", "first", "word", "after"))]
    words = rows.select("key", F.posexplode(F.arrays_zip(*around)).alias("at", "w")).select("key", "at", "w.*")
    firsts = patterns.select(F.substring_index("pattern", "\t", 1).alias("first")).distinct()
    words = words.join(firsts, "first", "left_semi").where((F.col("word") != "") & ~F.col("word").rlike("[0-9@]"))
    if share > 1:
        words = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0)
    words = words.select("key", "at", "word", F.explode(contexts(F.col("second"), F.col("first"), F.col("after"))).alias("pattern"))
    return words.join(patterns.select("pattern"), "pattern", "left_semi")


def places(text: Column, at: Column) -> Column:
    """Spans of the words with the numbers ``at``, in ascending order."""
    none = F.expr("struct(0 AS start, 0 AS k, 0 AS next, CAST(array() AS array<struct<kind: string, start: int, stop: int>>) AS all)")

    def add(acc: Column, piece: Column) -> Column:
        hit = F.coalesce(F.get(at, acc["next"]) == acc["k"], F.lit(False))
        stop = acc["start"] + F.length(F.regexp_replace(piece, r"\s++$", ""))
        one = F.array(F.struct(F.lit("id").alias("kind"), acc["start"].alias("start"), stop.alias("stop")))
        return F.struct((acc["start"] + F.length(piece)).alias("start"), (acc["k"] + 1).alias("k"),
                        (acc["next"] + hit.cast("int")).alias("next"),
                        F.when(hit, F.concat(acc["all"], one)).otherwise(acc["all"]).alias("all"))

    return F.aggregate(F.split(text, r"(?<=\s)(?=\S)"), none, add, lambda acc: acc["all"])


def learned_spans(rows: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """Spans that only learned patterns find, per ``key``, from rows with ``text`` and an ``instances`` array."""
    tokens = rows.select("key", F.explode("instances").alias("i")).select("key", "i.*")
    tokens = tokens.withColumn("pattern", F.explode("patterns")).drop("patterns").where("pattern IS NOT NULL")
    patterns = trusted_patterns(tokens, rounds, trust, support)
    span = F.struct(F.lit("id").alias("kind"), "start", "stop")
    with_short = F.col("weight") >= trust * F.col("short")
    numbered = tokens.where("open").join(patterns, "pattern").where((F.col("class") == LONG) | with_short)
    numbered = numbered.groupBy("key").agg(F.collect_set(span).alias("spans"))

    whole = patterns.where(with_short)
    for share in SHARES:  # a pattern that has too many words in a share of them has too many in all
        plain = plain_words(rows, whole, share).groupBy("pattern", "word").count()
        plain = plain.groupBy("pattern").agg(F.count("*").alias("plain"))
        found = whole.join(plain, "pattern", "left").fillna(0, ["plain"])
        whole = materialize(found.where(F.col("weight") >= trust * (F.col("short") + F.col("plain"))).drop("plain"), "trusted")
    hits = plain_words(rows, whole).groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("at"))
    hits = checked_broadcast(materialize(hits, "learned_words"))
    words = rows.select("key", "text").join(hits, "key").select("key", places(F.col("text"), F.col("at")).alias("spans"))
    return numbered.union(words).groupBy("key").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("learned"))


def with_private(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with all personal data of their text: ``base`` and ``learned`` (arrays of ``kind``, ``start``, ``stop``)."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), content.alias("text"), F.monotonically_increasing_id().alias("key"))
    rows = rows.withColumn("base", base_spans(F.col("text")))
    rows = rows.withColumn("numbered", F.when(F.col("text").rlike("[0-9@]"), occurrences(F.col("text"), NUMBERED)))
    rows = rows.withColumn("instances", instances(F.col("text"), F.col("numbered"), F.col("base")))
    rows = materialize(rows.select("key", "row", "base", "instances"), "private")
    rows = rows.withColumn("text", F.coalesce(F.col("row")[text], F.lit("")))
    none = F.expr("CAST(array() AS array<struct<kind: string, start: int, stop: int>>)")
    learned = checked_broadcast(materialize(learned_spans(rows), "learned_spans"))
    return (rows.select("key", "row", "base").join(learned, "key", "left")
            .select("row.*", "base", F.coalesce("learned", none).alias("learned")))


def find_private(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data per document: its id, ``base`` and ``learned`` (arrays of ``kind``, ``start`` and ``stop``)."""
    return with_private(docs.select(id_column, text), text).select(id_column, "base", "learned")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every piece of personal data in the text column by its kind in angle brackets."""
    spans = F.array_sort(F.transform(F.concat("base", "learned"), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(acc: Column, s: Column) -> Column:
        kept = F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"])
        new = F.concat(acc["done"], kept, F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["start"] >= acc["at"], F.struct(s["stop"].alias("at"), new.alias("done"))).otherwise(
            F.struct(F.greatest(acc["at"], s["stop"]).alias("at"), acc["done"].alias("done")))

    clean = F.aggregate(spans, start, cut, lambda acc: F.concat(acc["done"], F.substring(
        F.col(text), acc["at"] + 1, F.length(text))))
    found = with_private(docs, text)
    return found.withColumn(text, F.when(F.size("base") + F.size("learned") > 0, clean).otherwise(F.col(text))).select(*docs.columns)


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""
    found = find_private(read_table(spark, data_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.concat("base", "learned")).alias("spans"))
