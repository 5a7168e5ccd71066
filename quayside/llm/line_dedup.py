"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Two lines are alike when they share a half, have the same words but for at most
one in each, and are few character edits apart.  To find them, every line emits hashes of itself without each of its
words, and equal hashes meet in a group.  The earliest line of a group stands
for it, and so do the earliest whose left-out word is short enough to be near
all others with short ones.  The few lines that are like none of these are then
compared with all earlier lines of their groups.  In a large group, such as
"Posted by" and a name, only left-out words with a piece in common are compared:
of two words that are n edits apart, one can be cut into n + 1 pieces, and at
least one piece is found in the other near its place.

Most lines have no such partner.  Either the first or the second half of two
like lines is the same, so only lines that share a half with another one emit
their variants.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import settle, task_count

LEAST_VARIED = 3  # lines of fewer words only count as repeats when they are equal
LONG_WORDS = 8
MOST_EDITS = 40  # characters that differ between two like lines of so many words: two long words
LARGE_GROUP = 1000  # lines; smaller groups are compared without looking for pieces
NO_ID = -(2**63)
NOT_BLANK = r"[^ \t-\r]"

# Halves of a line of n words: as many words as half of n and half of n - 1, from
# either end, so that lines of n and n + 1 words share one.  ``rest`` is the
# other part, in which the two lines may differ.
_LENGTHS = "array_distinct(array(n div 2, (n - 1) div 2))"
_FIRST, _LAST = "xxhash64(1, substring_index(text, ' ', k))", "xxhash64(2, substring_index(text, ' ', -k))"
_HALVES = f"flatten(transform({_LENGTHS}, k -> array({_FIRST}, {_LAST})))"
_WITH_REST = f"""
    flatten(transform({_LENGTHS}, k -> array(
        named_struct('half', {_FIRST}, 'rest', substring_index(text, ' ', k - n)),
        named_struct('half', {_LAST}, 'rest', substring_index(text, ' ', n - k)))))
"""
# Hashes of the rest, whole and without each of its words, and that word.  Words add up to the
# whole, 36 bits each, so that no line is long enough to overflow.
_WORD = "(xxhash64(y) & 68719476735)"
_WHOLE = f"aggregate(rest, 0L, (a, y) -> a + {_WORD})"
_VARIANTS = f"""array_distinct(concat(
    array(named_struct('key', xxhash64(half, whole), 'word', '')),
    transform(rest, y -> named_struct('key', xxhash64(half, whole - {_WORD}), 'word', y))))"""


def _count_words(text: str) -> Column:
    """Words of a line: what single spaces separate."""
    return (F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit(" "), F.lit(""))) + 1).cast("int")


def _edits(n_words: Column, n_chars: Column) -> Column:
    """How many characters may differ: in short lines one in eight, so a year may but hardly a word that matters."""
    few = F.least(F.lit(MOST_EDITS), F.floor(n_chars / 8).cast("int"))
    return F.when(n_words >= LONG_WORDS, F.lit(MOST_EDITS)).otherwise(few)


def _split(text: Column) -> Column:
    return F.split(text, "\n")


def _cut(words: DataFrame) -> DataFrame:
    """Number the pieces of a word of ``length`` letters: one more than the edits that a like line can have.

    Words too short for that, and all words of small groups (length -1), have one empty piece.
    """
    # The later line may be longer, and so may have more edits than this one.
    most = F.least(F.lit(MOST_EDITS), F.expr("edits + 1 + edits div 7"))
    cut = words.withColumn("last", F.when(F.col("length") > most, most).otherwise(0))
    cut = cut.withColumn("i", F.explode(F.sequence(F.lit(0), "last"))).withColumn("start", F.expr("i * length div (last + 1)"))
    return cut.withColumn("size", F.expr("if(last = 0, 0, (i + 1) * length div (last + 1) - start)"))


def _share_piece(asked: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (line, other) of one group, the other one earlier, whose left-out words are few edits apart."""
    large = F.col("members") > LARGE_GROUP
    held = _cut(members.withColumn("length", F.when(large, F.length("word")).otherwise(-1)))
    held = held.select(
        "key", "length", "i", F.expr("substring(word, start + 1, size)").alias("piece"),
        F.col("line").alias("other"), F.col("first").alias("other_first"), F.col("word").alias("other_word"),
    )
    # Which lengths the other word can have, and how many edits its line then allows.
    own = asked.withColumn("own", F.length("word")).withColumnRenamed("edits", "few")
    lengths = F.when(large, F.sequence(F.greatest(F.col("own") - F.col("few"), F.lit(0)), F.col("own") + F.col("few"))).otherwise(F.array(F.lit(-1)))
    own = own.withColumn("length", F.explode(lengths))
    n, size = F.expr("n + int(length > 0) - int(own > 0)"), F.expr("n_chars + length + int(length > 0) - own - int(own > 0)")
    sought = _cut(own.withColumn("edits", _edits(n, size)))
    # A piece moves by no more than the edits before it, nor those after it.
    sought = sought.withColumn("low", F.expr("if(last = 0, 0, greatest(-i, own - length - last + i))"))
    sought = sought.withColumn("high", F.expr("if(last = 0, 0, least(i, own - length + last - i))")).where("low <= high")
    sought = sought.withColumn("move", F.explode(F.sequence("low", "high")))
    sought = sought.select("key", "length", "i", F.expr("substring(word, start + move + 1, size)").alias("piece"), "line", "first", "word", "few")
    near = F.levenshtein("word", "other_word", MOST_EDITS).between(0, F.col("few"))
    return sought.join(held, ["key", "length", "i", "piece"]).where((F.col("other_first") < F.col("first")) & near).select("line", "other").distinct()


def _like(lines: DataFrame) -> DataFrame:
    """(line) hashes of lines that have an earlier like line, from one row per distinct line.

    Its columns are line (a hash), first (where it stands first), halves (hashes
    of the halves that it shares), and text.
    """
    counted = lines.withColumn("n", _count_words("text")).withColumn("edits", _edits(F.col("n"), F.length("text")))
    halves = counted.select("line", "first", "halves", "edits", F.explode(F.expr(_WITH_REST)).alias("h"))
    halves = halves.where("array_contains(halves, h.half)").select("line", "first", "edits", "h.half", F.split("h.rest", " ").alias("rest"))
    keys = halves.withColumn("whole", F.expr(_WHOLE)).select("line", "first", "edits", F.explode(F.expr(_VARIANTS)).alias("v"))
    keys = keys.select("line", "first", "edits", "v.*")
    # Two words within the bound can be exchanged in one place, two below half of it also in different places.
    place, cut = F.struct("first", "line"), F.length("word")
    earliest = keys.groupBy("key").agg(
        F.min(place).alias("e"), F.min(F.when(cut <= F.col("edits"), place)).alias("f"),
        F.min(F.when(cut < F.col("edits") / 2, place)).alias("g"), F.min("line").alias("a"), F.max("line").alias("b"),
        F.count("line").alias("members"),
    ).where("a != b").select("key", F.array_distinct(F.array("e.line", "f.line", "g.line")).alias("others"), "members")
    grouped = keys.join(earliest, "key")
    pairs = grouped.select("line", F.explode("others").alias("other"), (F.col("members") > 2).alias("more")).where("other != line")
    pairs = pairs.groupBy("line", "other").agg(F.max("more").alias("more"))
    texts = lines.select(F.col("line").alias("other"), F.col("first").alias("other_first"), F.col("text").alias("other_text"), F.col("halves").alias("other_halves"))
    edits = _edits(_count_words("text"), F.length("text"))
    near = F.levenshtein("text", "other_text", MOST_EDITS).between(0, edits) & F.arrays_overlap("halves", "other_halves")

    def compare(pairs: DataFrame) -> DataFrame:
        # All uses of ``lines`` read the same columns, so that Spark computes them once.
        return pairs.join(lines, "line").join(texts, "other").where(F.col("other_first") < F.col("first"))

    # 2: like an earlier line, 1: like none so far, but its groups have more lines.
    state = F.when(near, 2).when(F.col("more"), 1).otherwise(0)
    judged = compare(pairs).groupBy("line").agg(F.max(state).alias("state"))
    left = judged.where("state = 1").select("line").join(lines, "line").select("line", _count_words("text").alias("n"), F.length("text").alias("n_chars"))
    groups = grouped.where("members > 2").drop("others")
    asked = groups.join(left, "line")
    members = groups.join(asked.select("key").distinct(), "key", "left_semi")
    later = compare(_share_piece(asked, members)).where(near).select("line").distinct()
    return judged.where("state = 2").select("line").union(later)


def mark_lines(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Add column ``lines``: n_lines, n_removed, and the text of the lines kept.

    Lines run in order of document id and place.  A line goes when an equal or
    like one comes before it.  Null texts have no lines and stay null; blank
    lines stay.  Documents without an id are left
    alone.  Rows that share an id are one document as to order, and repeated
    rows lose the same lines.  An existing column ``lines`` is replaced.
    """
    parts = task_count(docs.sparkSession)
    columns = [c for c in docs.columns if c != "lines"]
    # Dealt out once by id.  The id column itself is restored at the end, so that
    # both joins read the same columns and Spark shuffles the texts once.
    others = [c for c in columns if c not in (id, text)]
    number = F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("_doc")
    dealt = docs.where(F.col(text).isNotNull()).select(*others, text, number).repartition(parts, "_doc")
    restored = F.when(F.col("_doc") != NO_ID, F.col("_doc")).cast(docs.schema[id].dataType).alias(id)

    placed = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("doc"), F.posexplode(_split(F.col(text))).alias("place", "text"))
    written = placed.where(F.col("text").rlike(NOT_BLANK)).withColumn("n", _count_words("text"))
    varied = (F.col("n") >= LEAST_VARIED) & (_edits(F.col("n"), F.length("text")) > 0)
    hashed = settle(
        written.select(
            "doc", "place", F.xxhash64("text").alias("line"), F.when(varied, F.expr(_HALVES)).alias("halves"),
        )
    )
    first = hashed.groupBy("line").agg(F.min(F.struct("doc", "place")).alias("first"))
    halves = hashed.select("line", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("half")
    paired = halves.join(common, "half", "left_semi").groupBy("line").agg(F.collect_set("half").alias("halves")).join(first, "line")

    # The texts of lines with a partner, from the document that has them first.
    wanted = paired.groupBy(F.col("first.doc").alias("_doc")).agg(F.collect_list(F.struct("line", "first", "halves")).alias("wanted"))
    found = dealt.join(wanted.hint("shuffle_hash"), "_doc").select(F.explode("wanted").alias("x"), _split(F.col(text)).alias("all"))
    lines = found.select("x.*", F.expr("get(all, x.first.place)").alias("text")).where(F.xxhash64("text") == F.col("line"))
    lines = lines.where("text is not null and first is not null and size(halves) > 0")
    like = _like(lines.repartition(parts, "line"))

    repeats = hashed.select("doc", "place", "line").join(first, "line").join(like.withColumn("like", F.lit(True)), "line", "left")
    gone = repeats.where("like or first.doc != doc or first.place != place").groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("place").alias("gone"))
    kept = F.when(F.col("gone").isNull(), F.col(text)).otherwise(
        F.array_join(F.filter(_split(F.col(text)), lambda line, place: ~F.array_contains("gone", place)), "\n")
    )
    counted = F.struct(
        F.size(_split(F.col(text))).cast("long").alias("n_lines"),
        F.greatest(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"), kept.alias("text"),
    )
    marked = dealt.join(gone.hint("shuffle_hash"), "_doc", "left").select(
        *[restored if c == id else F.col(c) for c in columns], counted.alias("lines")
    )
    none = F.struct(F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed"), F.col(text).alias("text"))
    return marked.unionByName(docs.where(F.col(text).isNull()).select(*columns, none.alias("lines")))


def remove_lines(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The documents without repeated lines; those that lose all their words go."""
    marked = mark_lines(docs, text, id)
    kept = marked.where((F.col("lines.n_removed") == 0) | F.col("lines.text").rlike(NOT_BLANK))
    return kept.withColumn(text, F.col("lines.text")).select(docs.columns)
