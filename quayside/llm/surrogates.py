"""Replace personal data by made-up data of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses and titled names
are found by pattern.  Each value gets a surrogate computed from a secret key:
the same everywhere in the corpus, with its letters, digits and signs in the
same places, and for names of the same script and gender.  Different values
never share a surrogate, and no surrogate is a value that occurs.  Names are
drawn word by word, so that people keep their surname throughout, also where the
same text names them without a title.  Values that
clash draw again until none do; made-up names and addresses grow with each
attempt, so that there are always enough.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import settle

# Titles and the gender they tell; an optional dot follows.
MALE = "Mr|Mister|Sir|Herrn|Herr|Señor|Sr|Monsieur|Господин"
FEMALE = "Mrs|Ms|Miss|Madam|Frau|Señorita|Señora|Srta|Sra|Madame|Mme|Mademoiselle|Mlle|Госпожа"
NEUTRAL = "Dr|Doctor|Doktor|Docteur|Doctora|Dra|Prof|Professor|Professeur|Profesor|Profesora|Доктор|Профессор"
TITLES = f"(?:{FEMALE}|{MALE}|{NEUTRAL})"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:[-'’]?\p{Lu}\p{Ll}+)*+"
# Card numbers in groups; they count only with a valid checksum.
_GROUPED = "|".join(rf"\d{{4}}(?:{x}\d{{4}}){{2}}{x}\d{{1,4}}(?:{x}\d{{3}})?|\d{{4}}{x}\d{{6}}{x}\d{{4,5}}" for x in " -")
# Phone numbers after a country code, and national ones: the digits of each group.
_ABROAD = "|".join([
    r"\d{7,12}", r"(?:\(0\) ?)?\(?\d{2,5}\)?[ /.-]\d{5,8}", r"(?:\(0\) ?)?\d(?:[ .-]\d{2}){4}", r"\d{2,3}[ .-]\d{3}(?:[ .-]\d{2}){2}",
    r"(?:\(0\) ?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}",
])
_NATIONAL = "|".join([
    r"0\d(?:[ .-]\d{2}){4}", r"\(0\d{2,4}\) ?\d{5,8}", r"0\d{2,4}[ /-]\d{6,8}", r"\(?0\d{2,4}\)?[ -]\d{3,4}[ -]\d{3,4}",
    r"[89]\d[ .-]\d{3}(?:[ .-]\d{2}){2}", r"[6-9]\d{2}(?:[ .-]\d{2}){3}", r"[67]\d{2} \d{3} \d{3}(?! \d{3})",
])
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "card": rf"(?<![\d.,-])(?:\d{{13,19}}|{_GROUPED})(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    rf"|(?<![\w+])\+\d{{1,3}}[ .-]?(?:{_ABROAD})(?!\d)|(?<![\w+.,/-])(?<!\d )(?:{_NATIONAL})(?![\d/-]|[.,]\d)",
    "name": rf"(?<!\p{{L}}){TITLES}(?:\.? {TITLES})*+\.? {_NAME}(?: {_NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Syllables of made-up names, one for each hex digit, and how given names end.
_LATIN = ["ba", "co", "da", "fe", "ga", "ho", "ja", "ke", "la", "mo", "na", "pe", "ra", "so", "ta", "vi"]
_CYRILLIC = ["ба", "во", "да", "фе", "га", "хо", "жа", "ке", "ла", "мо", "на", "пе", "ра", "со", "та", "ви"]

SAME_FORMAT_TRIES = 4  # after so many clashes an address may change its format


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _kind(value: Column) -> Column:
    """The first kind whose pattern the whole value has."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()])


def _same_format(keep: str = "0") -> str:
    """SQL: characters of ``value`` after the first ``keep``, replaced by ones of their class from the hash ``h``."""
    letter = "chr({base} + conv(substr(h, 1 + (2 * i) % 63, 2), 16, 10) % 26)"
    return f"""array_join(transform(split(value, ''), (c, i) -> case
        when i < {keep} then c
        when c rlike '[0-9]' then cast(conv(substr(h, 1 + (2 * i) % 63, 2), 16, 10) % 10 as string)
        when c rlike '[a-z]' then {letter.format(base=97)}
        when c rlike '[A-Z]' then {letter.format(base=65)}
        else c end), '')"""


def _checksum(digits: str) -> str:
    """SQL: the Luhn sum of a card number, modulo ten; spaces and hyphens do not count."""
    return f"""aggregate(transform(split(reverse(translate({digits}, ' -', '')), ''), (c, i) -> try_cast(c as int) * (1 + i % 2)),
        0L, (a, d) -> a + d div 10 + d % 10) % 10"""


def _name() -> str:
    """SQL: a made-up name, longer with each attempt; given names end in -na or -n by gender."""
    def word(syllables: list[str], female: str, male: str) -> str:
        table = "array(" + ", ".join(map(_sql, syllables)) + ")"
        spelt = f"array_join(transform(sequence(1, 3 + attempt), k -> get({table}, cast(conv(substr(h, k, 1), 16, 10) as int))), '')"
        return f"initcap(concat({spelt}, case kind when 'woman' then {_sql(female)} when 'man' then {_sql(male)} else '' end))"

    return f"if(value rlike '[\\u0400-\\u04FF]', {word(_CYRILLIC, 'на', 'н')}, {word(_LATIN, 'na', 'n')})"


def _draw(values: DataFrame, key: str) -> DataFrame:
    """Add column ``surrogate`` to (kind, value, attempt)."""
    drawn = (
        values.withColumn("h", F.sha2(F.concat_ws("|", F.lit(key), "value", "attempt"), 256))
        .withColumn("top", F.substring_index("value", ".", -1))
        .withColumn("card", F.expr(f"if(kind = 'card', {_same_format('1')}, null)"))
    )
    # The last digit of a card number keeps its checksum, so valid numbers stay valid.
    off = f"({_checksum('value')} + 10 - {_checksum('concat(left(card, length(card) - 1), 0)')}) % 10"
    octet = "1 + conv(substr(h, {at}, 4), 16, 10) % 254"
    # Addresses with few or no characters to replace soon run out of others of their format.
    few = f"attempt >= {SAME_FORMAT_TRIES} or not left(value, length(value) - length(top)) rlike '[0-9A-Za-z]'"
    return drawn.withColumn(
        "surrogate",
        F.expr(f"""case kind
            when 'card' then concat(left(card, length(card) - 1), cast({off} as string))
            when 'ip' then concat_ws('.', {", ".join(f"cast({octet.format(at=at)} as string)" for at in (1, 5, 9, 13))})
            when 'phone' then {_same_format("length(regexp_extract(value, '^([+][0-9]{1,2}|[(]?0|)', 0))")}
            when 'email' then if({few}, concat(left(h, 8 + attempt), '@', right(h, 8), '.', top),
                concat(left({_same_format()}, length(value) - length(top)), top))
            else {_name()} end"""),
    ).select("kind", "value", "attempt", "surrogate")


def has_personal_data(text: Column) -> Column:
    """Whether a text has any such value.  Most have no digit, @ or title, and skip the long pattern."""
    maybe = text.rlike("[0-9@]")
    for title in f"{MALE}|{FEMALE}|{NEUTRAL}".split("|"):
        maybe = maybe | text.contains(title)
    return F.coalesce(maybe & text.rlike(ANY), F.lit(False))


def _draw_apart(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value), without clashes.

    Of several values of a kind with one surrogate the least keeps it.  The
    others, and those whose surrogate is a value itself, draw again.
    """
    drawn = settle(_draw(values.withColumn("attempt", F.lit(0)), key))
    while True:
        owner = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        real = drawn.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        judged = drawn.join(owner, ["kind", "surrogate"]).join(real, "surrogate", "left")
        clash = F.col("real").isNotNull() | (F.col("owner") != F.col("value"))
        again = settle(judged.where(clash).select("kind", "value", (F.col("attempt") + 1).alias("attempt")))
        if again.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        drawn = settle(drawn.join(again, ["kind", "value"], "left_anti").unionByName(_draw(again, key)))


def choose_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct (kind, value), without clashes.

    The words of a name after its titles each have their own surrogate.
    """
    role = F.expr(f"""case when at = size(words) - 1 then 'surname'
        when value rlike '^({FEMALE})[. ]' then 'woman' when value rlike '^({MALE})[. ]' then 'man' else 'given' end""")
    names = values.where("kind = 'name'")
    names = names.withColumn("titles", F.regexp_extract("value", rf"^{TITLES}(?:\.? {TITLES})*+\.? ", 0))
    names = names.withColumn("words", F.split(F.expr("substr(value, length(titles) + 1)"), " "))
    names = names.select("value", "titles", "words", F.posexplode("words").alias("at", "word"))
    names = names.select("value", "titles", "at", role.alias("kind"), "word")
    parts = names.select("kind", F.col("word").alias("value")).distinct()
    drawn = _draw_apart(values.where("kind != 'name'").select("kind", "value").unionByName(parts), key)
    renamed = names.join(drawn.withColumnRenamed("value", "word"), ["kind", "word"]).groupBy("value", "titles").agg(
        F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("new"))
    whole = F.concat("titles", F.array_join("new.surrogate", " "))
    return drawn.where("kind not in ('surname', 'woman', 'man', 'given')").select("value", "surrogate").unionByName(
        renamed.select("value", whole.alias("surrogate")))


def _renamed_words(new: str) -> Column:
    """From a map of values to surrogates, the words of names that change: structs old and new, longest first."""
    pairs = f"""flatten(transform(filter(map_entries({new}), e -> e.value is not null and e.key rlike '^{TITLES}[. ]' and not contains(e.key, '@')),
        e -> transform(split(e.key, ' '), (word, i) -> struct(-length(word) as size, word as old, get(split(e.value, ' '), i) as new))))"""
    return F.expr(f"array_sort(filter(array_distinct({pairs}), x -> x.old != x.new))")


def _rename(part: Column, words: str) -> Column:
    """A piece of text with each of the words replaced where it stands alone, also before a possessive."""
    def step(text: Column, word: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![\p{L}'’-])"), word["old"], F.lit(r"(?!\p{L}|[-'’]\p{Lu})"))
        return F.regexp_replace(text, alone, word["new"])

    return F.aggregate(words, part, step)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Put surrogates into the text column and their number into column ``n_replaced``.

    A name found with its title is also replaced where the text repeats one of
    its words alone; such mentions are not counted.  Null texts stay null with 0
    replaced, and repeated rows stay equal.  All
    other columns and rows stay; an existing ``n_replaced`` is replaced.  Only
    texts with personal data are shuffled.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    has = has_personal_data(F.col(text))
    found = docs.where(has).select(
        F.xxhash64(text).alias("_text"), F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))).alias("value")
    )
    found = settle(found.distinct())
    values = found.select(_kind(F.col("value")).alias("kind"), "value").distinct()
    no_card = F.expr(f"kind = 'card' and value rlike '[ -]' and {_checksum('value')} != 0")
    chosen = choose_surrogates(values.where(~no_card), key)
    by_text = found.join(chosen, "value", "left").groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("new"))
    by_text = by_text.withColumn("words", _renamed_words("new"))
    # What stands between the values, each part followed by the next surrogate.
    # The caller's columns stay in one struct, so that their names cannot clash.
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    changed = (
        docs.where(has).select(row, F.xxhash64(text).alias("_text"), F.col(text).alias("text")).join(by_text, "_text")
        .withColumn("old", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
        .withColumn("text", F.array_join(F.transform(
            F.split("text", ANY, -1),
            lambda part, i: F.concat(_rename(part, "words"), F.coalesce(F.element_at("new", F.get("old", i)), F.get("old", i), F.lit("")))), ""))
        .select("row", "text", F.size(F.filter("old", lambda x: F.element_at("new", x).isNotNull())).cast("long").alias("n"))
        .select(*[F.col("text" if c == text else f"row.`{c}`").alias(c) for c in columns], F.col("n").alias("n_replaced"))
    )
    return docs.where(~has).select(*columns, F.lit(0).cast("long").alias("n_replaced")).unionByName(changed)
