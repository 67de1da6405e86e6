"""Corpora made up to be hard: crowded formats, texts that cancel out in weak hashes, missing labels, long texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from recspark.llm import language, lines, minhash, phrases, quality, surrogates

ROWS = "doc_id long, text string"


def thue_morse(a: str, b: str, doublings: int = 12) -> str:
    for _ in range(doublings):
        a, b = a + b, b + a
    return a


def test_mirrored_words_are_different_texts(spark):
    common = " ".join(f"w{k}" for k in range(19))
    words = [thue_morse("a", "b"), thue_morse("b", "a")]
    docs = spark.createDataFrame([*enumerate(words), *((10 + k, f"{common} {w}") for k, w in enumerate(words))], ROWS)
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs.where("doc_id < 10")).collect()}
    assert found == {0: 0, 1: 1}
    assert {r.n_removed for r in phrases.without_repeated_phrases(docs.where("doc_id >= 10")).collect()} == {0}
    assert {r.n_removed_lines for r in lines.without_common_lines(docs.where("doc_id < 10"), least_words=1).collect()} == {0}


def test_crowded_formats_grow_until_every_entity_has_a_surrogate(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    addresses = [f"{a}@{b}.io" for a in letters[:16] for b in letters]  # made-up addresses, most of all that this format has
    docs = spark.createDataFrame([(k, f"Write to {x} or {x.upper()}!") for k, x in enumerate(addresses)], ROWS)
    rows = surrogates.with_surrogates(docs, "key").collect()
    new = [r.text.split()[2] for r in rows]
    assert len(set(new)) == len(addresses) and not set(new) & set(addresses)
    assert all(r.text == f"Write to {x} or {x.upper()}!" and x.endswith(".io") for r, x in zip(rows, new, strict=True))


def test_lines_of_a_table_with_clashing_columns(spark):
    line = "one line of more than five words"
    docs = spark.createDataFrame([(1, f"{line}\n\nx", 7, 8), (2, f"y\n{line}\n\nz", 7, 8)], ROWS + ", _id int, _gone int")
    got = {r.doc_id: r for r in lines.without_common_lines(docs).collect()}
    assert got[1].text == f"{line}\n\nx" and got[2].text in ("y\nz", "y\n\nz") and got[2]._id == 7 and got[2]._gone == 8


def test_quality_without_two_classes(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], ROWS)
    for labels, score in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0), ([(1, None)], 0.5)):
        model = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {r[0] for r in docs.select(quality.quality_column(spark, model)).collect()} == {score}


def test_a_language_of_long_texts_only_is_learned(spark):
    draw = random.Random(2)
    text = lambda parts, n: " ".join("".join(draw.choices(parts, k=3)) for _ in range(n))
    sounds = {"short": ["ka", "to", "mi", "re"], "long": ["ou", "eau", "ille", "que"]}
    rows = [(text(sounds[name], 40 if name == "short" else 2000), name) for name in sounds for _ in range(8)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    fresh = spark.createDataFrame([(text(sounds[name], 60), name) for name in sounds], "text string, lang string")
    got = fresh.select("lang", language.language_column(spark, model)["lang_pred"].alias("found")).collect()
    assert all(r.lang == r.found for r in got)


def test_texts_are_searched_for_personal_data_once(spark, tmp_path):
    path = str(tmp_path / "docs")
    made_up = [(1, "write to ann@example.org"), (1, "write to ann@example.org"), (None, "or to ann@example.org"), (2, "nothing here"), (3, ""), (4, None)]
    spark.createDataFrame(made_up, "doc_id long, text string").write.parquet(path)
    got = surrogates.with_surrogates(spark.read.parquet(path), "key")
    assert not [file for file in got.inputFiles() if path in file]  # the result reads what the search wrote, not the texts again
    assert Counter((r.doc_id, r.n_entities) for r in got.collect()) == {(1, 1): 2, (None, 1): 1, (2, 0): 1, (3, 0): 1, (4, 0): 1}
    assert {r.text for r in got.where("n_entities = 0").collect()} == {"nothing here", "", None}


def test_mentions_are_those_of_all_patterns_tried_everywhere(spark):
    draw = random.Random(5)
    # Made up: personal data and secrets in every neighbourhood, also directly behind each other.
    parts = [*"ab1f 09+-.@_%()/éЖ's\n", "Mr ", "Dr. ", "Anna", "von ", "𐀀", "deadbeef" * 4, "0123", "a@b.io", "+1 234 567 89", "10.0.0.1",
             "8 (912) 345-67-89", "(212) 555-0100", "4111 1111 1111 1111"]
    texts = [("".join(draw.choice(parts) for _ in range(draw.randint(1, 25))),) for _ in range(20000)]
    everywhere = "|".join(f"(?:{p})" for p in surrogates.PATTERNS.values())
    found = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    rows = spark.createDataFrame(texts, "text string").select("text", found(surrogates.ANY).alias("a"), found(everywhere).alias("b"))
    assert rows.where("size(a) > 0").count() > 10000
    assert rows.where("a <> b").isEmpty()
    assert rows.where(F.split("text", surrogates.ANY, -1) != F.split("text", everywhere, -1)).isEmpty()


def test_words_are_left_without_trying_every_pattern_inside():
    # Python has no sign for the end of the last match.
    begin = re.compile(surrogates.BEGIN.replace(r"|\G", ""))
    assert [k for k in range(14) if begin.match("words 12a+3 bc", k)] == [0, 6, 7, 8, 9, 10, 11, 12]
