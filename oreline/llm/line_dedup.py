"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Two lines match where the Jaccard similarity of their sets reaches a
threshold. Words are ordered from rare to frequent, so that matching sets must share a word among their
first few; the lengths of the sets and two sketches of their words rule out nearly all other pairs, and the
remaining ones are compared word by word. Equal sets are joined as one.

Everything here is a Spark expression; no row leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.session import remove_step, run_folder, store_step

PERCENT = 80
#: A set's likely match is sought by the last words of its prefix, so many, and among so many early sets for each. The
#: first words are often the very ones that an edit brought in.
LIKELY_WORDS, LIKELY_SETS = 3, 8
#: Counters that all words share by hash. More of them would order rare words better, not change the result.
COUNTERS = 1 << 16


def line_words(line: Column) -> Column:
    """The words in lower case, with an empty one between neighbouring white space; splitting at one character is quick."""
    return F.split(F.regexp_replace(F.lower(line), r"[\x09-\x0D]", " "), " ")


def word_set(line: Column) -> Column:
    """A 64-bit hash of each different word of a line."""
    return F.array_remove(F.array_distinct(F.transform(line_words(line), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def rarity(docs: DataFrame, text: str) -> Column:
    """A literal array: for each counter its rough logarithm, in the highest bits of a sort key."""
    word = F.explode(line_words(F.col(text))).alias("word")
    counts = docs.select(word).where("word != ''").groupBy(F.xxhash64("word").bitwiseAND(COUNTERS - 1).cast("int").alias("c")).count()
    ranks = [0] * COUNTERS
    for row in counts.collect():  # one row for each counter at most
        ranks[row["c"]] = int(4 * math.log2(row["count"] + 1)) << 55
    return F.from_json(F.lit(str(ranks)), "array<bigint>")


def describe_lines(docs: DataFrame, id_column: str, text: str, percent: int) -> DataFrame:
    """Lines with at least one word: document, line number, hash, set signature, size, sketches and prefix.

    The sketches hold for each of 128 groups of words whether the line has an odd number of them, so that those of
    two lines never differ in more bits than the lines in words. One of 64 bits would tell lines of 100 words hardly apart.
    """
    ranks = rarity(docs, text)
    lines = docs.select(F.col(id_column).alias("doc"), F.posexplode(F.split(text, "\n")).alias("n", "line"))
    lines = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))  # asking for the number of words would split every line twice
    lines = lines.select("doc", "n", F.hash("line").alias("line"), word_set(F.col("line")).alias("words"))

    def keys(table: Column) -> Column:
        return F.transform("words", lambda h: F.coalesce(F.get(table, h.bitwiseAND(COUNTERS - 1).cast("int")), F.lit(0)) + F.shiftrightunsigned(h, 9))

    lines = lines.withColumn("words", F.sort_array(F.flatten(F.transform(F.array(ranks), keys)))).withColumn("size", F.size("words"))
    prefix = F.expr(f"slice(words, 1, size - cast((size * {percent} + 99) DIV 100 AS int) + 1)")

    def sketch(half: int) -> Column:
        """The groups of the words whose seventh bit is ``half``."""
        bit = lambda w: F.call_function("shiftleft", F.shiftright(w, 6).bitwiseXOR(1 - half).bitwiseAND(1), w.bitwiseAND(63).cast("int"))
        return F.aggregate("words", F.lit(0).cast("bigint"), lambda a, w: a.bitwiseXOR(bit(w)))

    return lines.select("doc", "n", "line", F.xxhash64("words").alias("same"), "size", sketch(0).alias("sketch"), sketch(1).alias("other"),
                        F.transform(prefix, lambda w: F.hash(w)).alias("prefix"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read again."""
    return store_step(df, run_folder(df.sparkSession, name))


def candidates(earlier: DataFrame, later: DataFrame, percent: int) -> DataFrame:
    """A row for each word that two prefixes share, with the sketches' ``distance``, unless sizes or sketches rule the pair out.

    A set with a negative size is one that needs no earlier match any more.
    """
    a, b = earlier.alias("a"), later.alias("b")
    size, sought = F.abs("a.size"), F.col("b.size")
    distance = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) + F.bit_count(F.col("a.other").bitwiseXOR(F.col("b.other")))
    near = (size * 100 >= sought * percent) & (sought * 100 >= size * percent) & (distance * (100 + percent) <= (size + sought) * (100 - percent))
    pairs = a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.id") < F.col("b.id")) & near)
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), distance.alias("distance"))


def verify(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The later sets ``b`` of those pairs that reach the similarity, compared by the words of their texts.

    The list of compared lines is stored, so that Spark knows its size and only shuffles the texts if it is long. So are
    their words, which both sides of the comparison read.
    """
    spark = pairs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id").select("id", "doc", "n", "line")
    wanted = stored(wanted, "compared-lines")
    found = texts.join(wanted, F.col("text of").eqNullSafe(F.col("doc")) & (F.col("at") == F.col("n")) & (F.hash("text") == F.col("line")))
    folder = run_folder(spark, "compared-words")
    found = store_step(found.dropDuplicates(["id"]).select("id", word_set(F.col("text")).alias("words")), folder)
    both = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
    similar = F.size(F.array_intersect("x", "y")) * (100 + percent) >= (F.size("x") + F.size("y")) * percent
    matches = stored(both.where(similar).select("b").distinct(), "matches")
    remove_step(spark, folder)
    return matches


def find_repeats(docs: DataFrame, id_column: str, text: str, percent: int = PERCENT) -> DataFrame:
    """The lines to remove: ``doc``, line number ``n`` and the hash of the ``line``.

    One earlier match is enough to remove a line. So each set is first compared with one likely match: of some
    early sets that share one of a few words, the one with the nearest sketch. Only sets that do not match it
    are joined with all earlier ones, which spares most pairs within large groups of edited copies. Sets so small
    that one more word lowers the similarity too far match equal sets only, which are one set here; they form no pairs.
    """
    spark = docs.sparkSession
    described = run_folder(spark, "described-lines")
    lines = store_step(describe_lines(docs, id_column, text, percent), described)
    sets = lines.groupBy("same").agg(F.min(F.struct("doc", "n", "line", "size", "sketch", "other", "prefix")).alias("first")).select("same", "first.*")
    sets = stored(sets.orderBy("doc", "n", "line").withColumn("id", F.monotonically_increasing_id()), "word-sets")  # ids in the order of lines
    lines = stored(lines.select("doc", "n", "line", "same"), "lines")  # only distinct sets need their prefixes
    remove_step(spark, described)
    texts = docs.select(F.col(id_column).alias("text of"), F.posexplode(F.split(text, "\n")).alias("at", "text"))

    pairable = sets.where(F.col("size") * (100 - percent) >= percent)
    last = F.slice("prefix", F.greatest(F.size("prefix") - LIKELY_WORDS + 1, F.lit(1)), F.lit(LIKELY_WORDS))
    few = pairable.select("id", "size", "sketch", "other", F.explode(last).alias("word"))
    firsts = few.groupBy("word", F.col("id") % LIKELY_SETS).agg(F.min(F.struct("id", "size", "sketch", "other")).alias("first")).select("word", "first.*")
    likely = candidates(firsts, few, percent).groupBy("b").agg(F.min(F.struct("distance", "a")).alias("best")).select("best.a", "b")
    matched = verify(stored(likely, "likely-pairs"), sets, texts, percent)
    size = F.when(F.col("b").isNull(), F.col("size")).otherwise(-F.col("size")).alias("size")
    starts = pairable.join(matched, F.col("id") == F.col("b"), "left").select("id", size, "sketch", "other", F.explode("prefix").alias("word"))
    others = stored(candidates(starts, starts, percent).select("a", "b").distinct(), "line-pairs")  # both sides are shuffled as one
    matched = matched.union(verify(others, sets, texts, percent)).select(F.col("b").alias("id"), F.lit(True).alias("matched"))

    first = sets.join(matched, "id", "left").select("same", F.struct("doc", "n", "line").alias("first"), "matched")
    again = lines.join(first, "same")
    return again.where(F.col("matched").isNotNull() | (F.struct("doc", "n", "line") != F.col("first"))).select("doc", "n", "line").distinct()


def place(n: Column, line: Column) -> Column:
    """A line's number and hash in one integer; sets of integers are quick to compare."""
    return F.shiftleft(n.cast("bigint"), 32).bitwiseOR(line.cast("bigint").bitwiseAND(0xFFFFFFFF))


def line_number(place: Column) -> Column:
    return F.shiftright(place, 32).cast("int")


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", name: str = "removed_lines",
                          percent: int = PERCENT) -> DataFrame:
    """Documents without the lines that match an earlier one, and ``name``, the numbers of those lines.

    Earlier means in a document with a smaller id, or further up in the same one; a line goes even if the
    one it matches goes too. Case and order of words do not matter. Lines without words stay, as do all
    documents: one that loses all its lines has an empty text, a null text stays null. Of rows that repeat
    an id, equal lines at the same place count as one line. Other columns stay; one called ``name`` is replaced.
    """
    docs = docs.drop(name)
    repeats = stored(find_repeats(docs, id_column, text_column, percent), "repeated-lines")
    gone = repeats.groupBy("doc").agg(F.sort_array(F.collect_list(place(F.col("n"), F.col("line")))).alias("gone"))
    gone = gone.toDF("repeats of document", "repeats found")  # names that a table of documents will hardly have
    text, found = docs[text_column], F.col("repeats found")

    def others(lines: Column) -> Column:
        left = F.array_except(F.transform(lines, lambda line, n: place(n, F.hash(line))), found)
        return F.transform(left, lambda p: F.get(lines, line_number(p)))

    left = F.get(F.transform(F.array(F.split(text, "\n")), others), F.lit(0))  # the lambda's argument is split once only
    cleaned = F.when(found.isNull(), text).otherwise(F.array_join(left, "\n")).alias(text_column)
    removed = F.coalesce(F.transform(found, line_number), F.array().cast("array<int>")).alias(name)
    marked = docs.join(gone, docs[id_column].eqNullSafe(F.col("repeats of document")), "left")
    return marked.select(*[cleaned if c == text_column else docs[c] for c in docs.columns], removed)
