"""Repeated passages across a corpus, found word by word wherever they begin and end.

Every word begins a suffix of its text. Suffixes that agree in their first
``min_words`` words are neighbours in suffix order, an interval with a common
prefix of that length. All of an interval but its first suffix begin later copies;
together they cover each maximal repeated passage.

Suffixes get their names by prefix doubling: the name of the first 2n words comes
from the names of two neighbouring runs of n words. Names are hashes instead of
ranks, so a round stays within the text. After eight words it is cheaper to join the
runs that make up the whole prefix, and only these last names are shuffled.

Most suffixes have no neighbour. Only those near a repeated anchor are named: a run
of words whose place depends on the words around it alone, so that equal passages
hold equal anchors. Of texts that occur several times the first stands for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirestream.llm.sieve import sieve, sifted
from wirestream.llm.storage import Workspace

SPACES = " \t\n\r\f\v"
ANCHOR_WORDS = 25
MARKED = 8  # one word in about so many begins an anchor; a power of two


def _trimmed(text: Column | str) -> Column:
    return F.btrim(text, F.lit(SPACES))


def _words(text: Column | str) -> Column:
    return F.split(_trimmed(text), r"\s+")


def _hashed(texts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``hashes``, those of the text's words."""
    return texts.select(*columns, F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("hashes"))


def _anchors(texts: DataFrame, size: int, min_words: int) -> DataFrame:
    """``version, at, anchor`` for runs of ``size`` words, at least one in every window.

    They begin at marked words, and at every word from which on no word is
    marked for as long as an anchor that begins there still fits the window.
    """
    room = min_words - size + 1
    marked = F.transform("hashes", lambda h, i: F.when(h.bitwiseAND(F.lit(MARKED - 1)) == 0, i))
    marks = _hashed(texts, "version").select("*", F.array_compact(marked).alias("marks"))
    bounds = marks.select("*", F.concat(F.array(F.lit(-1)), "marks", F.array(F.size("hashes"))).alias("bounds"))
    before = lambda i: F.get("bounds", i - 1)
    gaps = F.transform("bounds", lambda b, i: F.when(b - before(i) > room, F.sequence(before(i) + 1, b - room)))
    fitting = F.filter("marks", lambda m: m <= F.size("hashes") - size)
    starts = bounds.select("version", "hashes", F.concat(fitting, F.flatten(F.array_compact(gaps))).alias("starts"))
    anchors = F.transform("starts", lambda s: F.struct(s.alias("at"), F.xxhash64(F.slice("hashes", s + 1, size)).alias("anchor")))
    # Spark would filter by the array of a plain inline first, and split the text anew for every word.
    long_enough = F.when(F.size("hashes") >= min_words, anchors)
    return starts.select("version", F.inline_outer(long_enough)).where("at is not null")


def _named_suffixes(texts: DataFrame, size: int, min_words: int) -> DataFrame:
    """``id, version, start, name, ends`` for the suffixes around anchors at ``places``, named by their first ``min_words`` words."""
    double = lambda names, n: F.zip_with(names, F.slice(names, n + 1, F.size(names)), lambda a, b: F.xxhash64(a, b))
    rounds = [n for n in (1, 2, 4) if 2 * n <= min_words]
    doubled = F.aggregate(F.array(*map(F.lit, rounds)), F.col("hashes"), double) if rounds else F.col("hashes")
    # Words far from all places need no names.
    before = F.greatest(F.lit(0), F.array_min("places") - (min_words - size))
    near = _hashed(texts, "id", "version", "places").withColumn("before", before)
    near = near.withColumn("hashes", F.slice("hashes", F.col("before") + 1, F.array_max("places") + min_words - F.col("before")))
    near = near.withColumn("places", F.transform("places", lambda p: p - F.col("before")))
    named, length = near.select("*", doubled.alias("names")), 2 ** len(rounds)

    first = lambda p, i: F.greatest(F.lit(0), p - (min_words - size), F.get("places", i - 1) + 1)
    last = lambda p: F.least(p, F.size("hashes") - min_words)
    around = F.transform("places", lambda p, i: F.when(first(p, i) <= last(p), F.sequence(first(p, i), last(p))))
    starts = named.select("id", "version", "before", "hashes", "names", F.flatten(F.array_compact(around)).alias("starts"))
    # Runs of the last length, the final one overlapping, name all the words.
    runs = [*range(0, min_words - length, length), min_words - length]
    name = lambda s: F.xxhash64(*[F.get("names", s + i) for i in runs])
    ends = lambda s: F.hash(F.get("hashes", s), F.get("hashes", s + min_words - 1))
    suffixes = F.transform("starts", lambda s: F.struct((s + F.col("before")).alias("start"), name(s).alias("name"), ends(s).alias("ends")))
    return starts.select("id", "version", F.inline_outer(suffixes)).where("start is not null")


def repeated_passages(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``version, first_id, removed``: texts that occur again or hold later copies.

    ``version`` is the text's hash, ``first_id`` the smallest id with that text,
    and ``removed`` has the spans of words that are later copies there, in order.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )
    firsts = work.save(texts.groupBy("version").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")), "texts")

    size = min(ANCHOR_WORDS, (min_words + 1) // 2)
    place, alike = F.struct("version", "at"), Window.partitionBy("anchor")
    anchors = _anchors(texts, size, min_words).select("*", (F.min(place).over(alike) != F.max(place).over(alike)).alias("repeated"))
    places = anchors.where("repeated").groupBy("version").agg(F.array_sort(F.collect_set("at")).alias("places"))
    places = work.save(places.join(firsts, "version").select("version", F.col("first_id").alias("id"), "places"), "places")
    likely, _ = sifted(texts, F.col("version"), sieve(places.select("version")))

    first = F.min(F.struct("id", "version", "start")).over(Window.partitionBy("name", "ends"))
    suffixes = _named_suffixes(likely.join(places, ["version", "id"]), size, min_words).withColumn("first", first)
    same = (F.col("id") == F.col("first.id")) & (F.col("version") == F.col("first.version"))
    # A suffix that overlaps its own first copy is part of it.
    later = suffixes.where(~same | (F.col("start") >= F.col("first.start") + min_words))
    starts = later.groupBy("version").agg(F.array_sort(F.collect_set("start")).alias("starts"))
    apart = lambda a, b: F.coalesce(b - a > min_words, F.lit(True))
    begins = F.filter("starts", lambda s, i: apart(F.get("starts", i - 1), s))
    ends = F.transform(F.filter("starts", lambda s, i: apart(s, F.get("starts", i + 1))), lambda s: s + min_words)
    spans = starts.select("version", F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("start"), e.alias("end"))).alias("removed"))
    return firsts.join(spans, "version", "left").where("last_id > first_id or removed is not null").select("version", "first_id", "removed")


def drop_repeated_lines(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of repeated passages, and ``removed`` with the spans of words taken out.

    A passage is repeated if it has at least ``min_words`` words and they also
    follow each other at an earlier place: in a document with a smaller id or
    further up in the same one. It may begin and end anywhere in a line; only
    words are compared, not the spaces and line breaks between them. The first
    copy stays. Spans count words from 0 and exclude their ``end``.

    Texts that lose a passage also lose spaces at their ends. Null texts and
    rows with a null id stay as they are, repeated rows of one id are treated
    alike, and a column named ``removed`` is replaced.
    """
    docs = docs.drop("removed")
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    found = work.save(repeated_passages(docs, work, id_col, text_col, min_words), "removed")
    found = found.withColumnsRenamed({"version": "__version", "first_id": "__first", "removed": "__removed"})
    likely, untouched = sifted(docs, F.xxhash64(text_col), sieve(found.select("__version")))
    joined = likely.join(found, F.xxhash64(likely[text_col]) == F.col("__version"), "left")

    # Each word with the spaces after it.
    parts = F.when(F.col(text_col).isNotNull() & F.col("__first").isNotNull(), F.split(_trimmed(text_col), r"(?<=\s)(?=\S)"))
    words = joined.withColumn("__words", parts)
    whole = F.when(F.size("__words") >= min_words, F.array(F.struct(F.lit(0).alias("start"), F.size("__words").alias("end"))))
    removed = F.when(F.col(id_col) > F.col("__first"), whole).when(F.col(id_col) == F.col("__first"), F.col("__removed"))
    cut = words.withColumn("__removed", removed)
    stops = F.concat(F.transform("__removed", lambda r: r["start"]), F.array(F.size("__words")))
    begin = lambda i: F.coalesce(F.get("__removed", i - 1)["end"], F.lit(0))
    kept = F.flatten(F.transform(stops, lambda stop, i: F.slice("__words", begin(i) + 1, stop - begin(i))))
    text = F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(_trimmed(F.array_join(kept, "")))
    out = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return cut.select(*out, F.coalesce("__removed", nothing).alias("removed")).union(untouched.select("*", nothing.alias("removed")))
