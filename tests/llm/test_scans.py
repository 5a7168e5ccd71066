"""Secrets, quality signs, benchmark passages and personal data on small made-up texts."""

import re

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import contamination, quality_classifier, quality_rules, secret_scan, surrogates, weak_labels

# All keys, passwords and people in this file are invented.


def test_known_secret_formats():
    text = 'API_key : "abcdef12" token=a AKIA' + "B2" * 10 + " " + "0f" * 15 + " é password=hunter2"
    found = secret_scan.secrets_in(text)
    assert [k for k, _, _ in found] == ["assign", "access", "hex", "assign"]
    assert text[found[-1][1] : found[-1][2]] == "password=hunter2"
    assert secret_scan.secrets_in(None) == secret_scan.secrets_in("") == []


def test_short_assignment_hides_what_it_covers():
    assert secret_scan.secrets_in("secret=token: abcdefgh") == []


def test_entropy_follows_the_window():
    run = "g" * 30 + "Zk3Qp9Xw7Lm2Vt8Rb5Hn" + "g" * 30
    spans = secret_scan.random_spans(run, 3.6)

    def bits(window):
        shares = np.unique(list(window), return_counts=True)[1] / len(window)
        return -(shares * np.log2(shares)).sum()

    covered = {i for a, b in spans for i in range(a, b)}
    assert covered == {j for i in range(len(run) - 19) if bits(run[i : i + 20]) >= 3.6 for j in range(i, i + 20)}
    assert [k for k, _, _ in secret_scan.secrets_in("x " + run)] == ["entropy_mixed"]
    assert secret_scan.secrets_in("123e4567-e89b-12d3-a456-426614174000") == []


def test_random_letters_and_keys_beside_allowed_words():
    letters, mixed = "qZwXkRtBvNmLpHsDfGjKcVyT", "Zk3Qp9Xw7Lm2Vt8Rb5HnYc4D"  # made-up keys
    for text, kind, key in (
        (f"the {letters} end", "entropy_letters", letters), (f"example_key={mixed}", "entropy_mixed", mixed),
        (f"example_{mixed}", "entropy_mixed", mixed), (f"/dummy/{letters}", "entropy_letters", letters),
    ):
        assert [(k, text[a:b]) for k, a, b in secret_scan.secrets_in(text)] == [(kind, key)]
    for text in (
        "getElementsByClassNameAndAttribute", "Donaudampfschifffahrtsgesellschaft", "abcdefghijklmnopqrstuvwxyz", "well-known-and-documented-things",
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "id_example=123e4567-e89b-12d3-a456-426614174000",
    ):
        assert secret_scan.secrets_in(text) == []


def test_masked_secrets(spark):
    rows = spark.createDataFrame([("token=abc123def end",), (None,)], "text string")
    assert [r[0] for r in secret_scan.mask_secrets(rows).collect()] == ["[secret] end", None]


def test_repeated_words_against_every_window():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 40):
        found = [b"%d" % x for x in rng.integers(0, 4, n)]
        windows = [tuple(found[i : i + 3]) for i in range(n - 2)]
        want = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        assert quality_rules.repeated_words(found) == len(want)


def test_weak_labels_find_the_better_rule():
    rng = np.random.default_rng(2)
    good = rng.random(4000) < 0.8
    votes = [np.where(rng.random(4000) < right, good, ~good) for right in (0.97, 0.95, 0.6)]
    counts: dict[int, int] = {}
    for row in zip(*votes):
        code = sum(int(v) * 3 ** (2 - j) for j, v in enumerate(row))
        counts[code] = counts.get(code, 0) + 1
    odds = weak_labels.fit(counts, 3)
    assert odds[0, 1] > odds[2, 1] and odds[0, 0] < odds[2, 0] < 0.5
    assert np.isfinite(weak_labels.fit({}, 3)).all()


def test_quality_on_labelled_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality is not null").dropDuplicates(["doc_id"])
    for judged in (
        quality_classifier.score(docs).select("doc_id", (F.col("p_good") >= 0.5).alias("good")),
        quality_rules.judge(docs).where("signs.n_words >= 50").select("doc_id", F.col("kept").alias("good")),
    ):
        right = judged.join(labels, "doc_id").select(F.avg((F.col("good") == (F.col("quality") == 1)).cast("int"))).first()[0]
        assert right > 0.93
    assert quality_classifier.keep_good(docs.limit(0)).count() == 0
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_benchmark_windows(spark):
    item = "One two, three four five six seven eight nine TEN eleven"
    docs = spark.createDataFrame(
        [(1, "a b " + item.upper() + " c"), (2, "one two three four five six seven eight nine"), (3, None), (4, "say: short item!"), (4, "say: short item!")],
        "doc_id int, text string",
    ).withColumn("leak", F.lit(1))
    items = spark.createDataFrame([("x", item), ("y", "Short item"), ("z", None), (None, "say"), ("w", "..")], "item_id string, text string")
    for block in (contamination.BLOCK_WORDS, 1):
        before, contamination.BLOCK_WORDS = contamination.BLOCK_WORDS, block
        got = {r.doc_id: tuple(r.leak) for r in contamination.mark(docs, items).collect()}
        contamination.BLOCK_WORDS = before
        assert got == {1: (14, 11, [2, 13], ["x"]), 2: (9, 0, [], []), 3: (0, 0, [], []), 4: (3, 2, [1, 3], ["y"])}
    assert sorted(r.text or "" for r in contamination.remove(docs, items, whole=False).collect())[1:3] == ["a b  c", "one two three four five six seven eight nine"]
    assert [r.doc_id for r in contamination.remove(docs, items).orderBy("doc_id").collect()] == [2, 3]
    assert contamination.mark(docs, items.limit(0)).where("leak.n_hit > 0").count() == 0


def test_surrogates_keep_format_and_identity(spark):
    rows = [
        (1, "Write to jo.doe7@mail.example.com or +1 (212) 555-0147, card 4111111111111111, host 10.20.30.40."),
        (2, "Mr. John Smith knows jo.doe7@mail.example.com; Mrs. Smith and Госпожа Анна Иванова do not."),
        (3, None), (3, None), (4, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = [(r.doc_id, r.text, r.n_replaced) for r in surrogates.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert [n for _, _, n in got] == [4, 4, 0, 0, 0]
    first, second = got[0][1], got[1][1]
    shape = re.fullmatch(r"Write to ([a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com) or \+1 \(\d{3}\) \d{3}-\d{4}, card (4\d{15}), host [\d.]+\.", first)
    assert shape and shape[1] in second and "jo.doe7" not in first + second
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(shape[2]))]
    assert sum(d // 10 + d % 10 for d in digits) % 10 == 0
    names = re.match(r"Mr\. \w+n (\w+) knows \S+ Mrs\. (\w+) and Госпожа [А-я]+на [А-я]+ do", second)
    assert names and names[1] == names[2] != "Smith"


def test_later_mentions_of_a_name(spark):
    # Made-up people.
    rows = [
        (1, "Smith was late. Mr. John Smith called. Later Smith paid, John left in Smith's car and Smithson stayed. Mrs. Ana O'Brien knows O'Brien."),
        (2, "John Smith is not found without a title."),
    ]
    clashing = ["new", "old", "_text", "words", "row", "value"]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumns({c: F.lit(c) for c in clashing})
    replaced = surrogates.replace_personal_data(docs, "k")
    assert replaced.columns == [*docs.columns, "n_replaced"] and replaced.select(clashing).distinct().collect() == [tuple(clashing)]
    first, second = replaced.orderBy("doc_id").collect()
    found = re.fullmatch(
        r"(\w+) was late\. Mr\. (\w+) (\w+) called\. Later (\w+) paid, (\w+) left in (\w+)'s car and Smithson stayed\. "
        r"Mrs\. (\w+) (\w+) knows (\w+)\.", first.text)
    assert found and found[1] == found[3] == found[4] == found[6] and found[2] == found[5] and found[8] == found[9]
    assert not {"John", "Smith", "Ana", "O'Brien"} & set(found.groups()) and first.n_replaced == 2
    assert second.text == rows[1][1]


def test_clashing_surrogates_draw_again(spark):
    values = spark.range(3000).selectExpr("'ip' kind", "concat_ws('.', 1 + id div 250, 1 + id % 250, 7, 7) value")
    two_digits = spark.range(90).selectExpr("'phone' kind", "cast(10 + id as string) value")
    for rows in (values, two_digits.limit(40)):
        got = surrogates.choose_surrogates(rows, "k").collect()
        real, new = {r.value for r in got}, {r.surrogate for r in got}
        assert len(got) == len(real) == len(new) and not real & new


def test_surrogates_never_run_out(spark):
    # Made-up surnames, more than there are names of three syllables, and addresses with next to nothing to replace.
    names = spark.range(5000).selectExpr("'name' kind", "concat('Mr. ', initcap(translate(conv(id, 10, 16), '0123456789', 'ghijklmnop')), 'x') value")
    whole = names.limit(500).selectExpr("kind", "replace(value, 'Mr. ', 'Mr. John ') value")
    short = spark.range(20).selectExpr("'email' kind", "concat(id div 5, '@', id % 5, '.com') value")
    odd = spark.createDataFrame([("email", "_@-.com"), ("email", "%@-.com")], "kind string, value string")
    more = spark.range(60).selectExpr("'email' kind", "concat('_', id div 10, '@', id % 10, '.com') value")
    got = {r.value: r.surrogate for r in surrogates.choose_surrogates(names.union(whole).union(short).union(odd).union(more), "k").collect()}
    assert len(got) == 5582 == len(set(got.values())) and not set(got) & set(got.values())
    for value, new in got.items():
        if value.startswith("Mr. John "):
            assert new.split(" ")[-1] == got[value.replace("John ", "")].split(" ")[-1]


def test_common_formats_of_personal_data(spark):
    # Made-up numbers and people.
    private = ["4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "+49 30 12345678", "01 23 45 67 89", "+34 612 345 678",
               "+33 1 23 45 67 89", "030 12345678", "+44 20 7946 0958", "612 345 678", "+4915112345678", "Dr. Smith", "Herr Dr. Müller", "Prof. Anna O'Brien-Jones"]
    public = ["4111 1111 1111 1112", "1 234 567 890", "2023-01-15 10:20", "1.234.567", "pages 100 200 300", "Drive Home", "10 20 30 40 50"]
    rows = spark.createDataFrame(list(enumerate(f"see {x}, then" for x in private + public)), "doc_id int, text string")
    got = [(r.text, r.n_replaced) for r in surrogates.replace_personal_data(rows, "k").orderBy("doc_id").collect()]
    for value, (text, n) in zip(private, got):
        new = text.removeprefix("see ").removesuffix(", then")
        assert n == 1 and new != value and re.sub(r"\w+", "", new)[:1] == re.sub(r"\w+", "", value)[:1], (value, text)
        if value[0] in "+0346":
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value)
    assert got[len(private):] == [(f"see {x}, then", 0) for x in public]


def test_random_spans_beside_known_secrets():
    """Made-up keys: one inside a known format is reported once, one beside it by its entropy."""
    key = "q7Zk2Lm9Xw4Rt8Vb3Nc6"
    found = secret_scan.secrets_in(f"token={key} {key}\n" * 3000)
    line = len(f"token={key} {key}\n")
    kinds = [("assign", 0, 6 + len(key)), ("entropy_mixed", 7 + len(key), line - 1)]
    assert found == [(kind, i * line + a, i * line + b) for i in range(3000) for kind, a, b in kinds]
