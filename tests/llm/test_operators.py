"""Corpus operators against brute force on small, made-up rows that include odd ones."""

import collections
import pickle
import random
import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recspark.llm import bpe, contamination, language, lines, minhash, phrases, pivots, quality, suffixes, surrogates
from recspark.llm.components import components

DOCS = "doc_id long, text string, id string, n_words string"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    """Made-up texts: random words, near copies, shared passages, repeated words, null, empty and long ones."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    base = [[word() for _ in range(draw.randint(3, 160))] for _ in range(14)]
    shared = [word() for _ in range(30)]
    near = [w if draw.random() > 0.03 else "changed" for w in base[3]]
    out = [" ".join(x) for x in base]
    out += [" ".join(near), out[5], out[5] + "\n", " ".join(base[1][:9] + shared + base[2]), " ".join(shared + base[4])]
    return [None, "", " \t\n", "la " * 300, *out, " ".join(word() for _ in range(6000)), "ONE two", "one TWO"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", None) for k, t in enumerate(texts())] + [(None, "no key", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def earlier_windows(split, window):
    """Units of every text, and which of them an earlier equal window covers."""
    seen, out = set(), {}
    for k, text in enumerate(texts()):
        units = split((text or "").encode())
        gone = [False] * len(units)
        for i in range(len(units) - window + 1):
            piece = tuple(units[i : i + window])
            if piece in seen:
                gone[i : i + window] = [True] * window
            seen.add(piece)
        out[k] = (units, gone)
    return out


def test_repeated_phrases(docs):
    got = {r.doc_id: r for r in phrases.without_repeated_phrases(docs).collect()}
    expected = earlier_windows(WORD.findall, 20)
    assert got.keys() == expected.keys()
    for k, (words, gone) in expected.items():
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (got[k].n_words, got[k].n_removed, bytes(got[k].kept)) == (len(words), sum(gone), kept)


def test_repeated_bytes(docs):
    got = {r.doc_id: r for r in suffixes.without_repeated_bytes(docs).collect()}
    for k, (data, gone) in earlier_windows(bytes, 100).items():
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(data), sum(gone), spans)
        assert bytes(got[k].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)


@pytest.mark.parametrize("parts", [1, 7])
def test_repeated_rows_keep_one_result(docs, parts):
    rows = docs.select("doc_id", "text")
    again = rows.union(rows.where("doc_id % 2 = 0")).union(rows.where("doc_id % 4 = 0")).repartition(parts)
    for find in (phrases.without_repeated_phrases, suffixes.without_repeated_bytes):
        once = {r.doc_id: r for r in find(rows).collect()}
        got = find(again).collect()
        assert collections.Counter(r.doc_id for r in got) == {k: 1 + (k % 2 == 0) + (k % 4 == 0) for k in once}
        assert all(r == once[r.doc_id] for r in got)


def test_crowded_anchors_are_dealt_out_in_blocks(spark):
    rows = [(k, f"start{k} " + " ".join(f"w{i}" for i in range(19)) + f" end{k % 7}") for k in range(60)]
    table = spark.createDataFrame(rows, "id long, text string")
    unit = phrases.word_windows(20)
    runs = phrases.repeated_windows(table, unit, phrases.earlier_phrases(20), shard=9)
    assert sorted(r.id for r in runs.collect()) == list(range(7, 60))


def test_suffix_buckets_sort_by_depth():
    data = np.frombuffer(b"abracadabra" * 9 + b"abrabra", np.uint8)
    raw = data.tobytes()
    for depth in (3, 8, 21):
        buckets = suffixes.suffix_buckets(data, depth)
        pieces = [raw[i : i + depth] for i in range(len(raw) - depth + 1)]
        assert len(set(zip(buckets, pieces, strict=True))) == len(set(pieces)) == len(set(buckets.tolist()))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [4000, 2])
def test_near_duplicates(docs, block):
    sets = {k: shingles(t) for k, t in enumerate(texts())}
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, block=block).collect()}
    assert got == {k: (len(s), label[k], label[k] == k) for k, s in sets.items()}
    assert sum(not kept for _, _, kept in got.values()) >= 3


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 3), (20, 21), (5, 5), (None, 4), *((k, 100) for k in range(101, 160))]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys((1, 2, 3, 8, 9), 1), 20: 20, 21: 20, **dict.fromkeys(range(100, 160), 100)}


def test_top_products(spark):
    draw = np.random.default_rng(3)
    rows = [(k, [float(x) for x in draw.normal(size=6)]) for k in range(300)] + [(k, [0.5] * 6) for k in range(300, 340)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, []), (None, [1.0] * 6), (404, [2.0])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = collections.defaultdict(list)
    for r in pivots.top_products(table, table.where("id % 20 = 0"), k=5, pivots=4, block=50).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    scaled = {k: np.floor(1024 * np.array(v + [0.0] * (6 - len(v)))).astype(int) for k, v in [*rows, odd[-1]]}
    for q in range(0, 340, 20):
        best = sorted((-int(scaled[q] @ v), k) for k, v in scaled.items() if k != q)[:5]
        assert got[q] == [(k, -s) for s, k in best]
    assert len(got) == 17
    none = table.where("id < 0")
    assert pivots.top_products(none, none).count() == 0


def test_patience_and_common_lines(spark):
    assert lines.patience([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]
    long = "this line has quite a few words"
    rows = [(1, f"{long}\nshort\nown one"), (2, f"other\n{long}\nshort"), (3, "short\nalone"), (4, None), (5, ""), (None, long)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in lines.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("other", 3, 2), 3: ("short\nalone", 2, 0), 4: (None, 0, 0), 5: ("", 1, 0), None: (long, 1, 0)}


def test_repeated_lines_find_a_partner(spark):
    assert lines.patience([1, 2, 1, 2, 3, 3], [4, 2, 1, 2, 4, 3, 3, 4]) == [(1, 1), (2, 2), (3, 3), (4, 5), (5, 6)]
    twice = "a line that stands here more than once\n" * 2
    rows = [(1, f"{twice}first"), (2, f"second\n{twice}end"), (3, twice + twice), (4, twice + twice)]
    got = lines.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed_lines for r in got} == {1: 0, 2: 2, 3: 4, 4: 5}


def test_unanchored_lines_with_too_many_pairs():
    assert lines.patience([7, 1, 1, 2, 2, 7], [8, 1, 1, 2, 2, 8]) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    # Long lists are aligned like short ones: all but one line of each has a partner.
    for n in (3, 800):
        assert lines.patience([1, 2] * n, [2, 1] * n) == [(k, k + 1) for k in range(2 * n - 1)]


def test_common_lines_in_another_order():
    assert lines.common_lines([1, 2, 3, 4, 5, 6], [5, 6, 9, 3, 4, 1, 8, 1], [5] * 8, 5) == [0, 1, 3, 4, 5, 7]
    # Short lines in order do not hide a long one out of order; they go with a long neighbour only.
    assert lines.common_lines([1, 2, 7, 3, 8, 4], [4, 1, 9, 2, 9, 3], [6, 1, 1, 1, 1, 1], 5) == [0]
    assert lines.common_lines([1, 2], [1, 2] * 20000, [3] * 40000, 5) == list(range(40000))
    draw = random.Random(5)
    for _ in range(300):
        a, b = ([draw.randrange(12) for _ in range(draw.randrange(15))] for _ in range(2))
        assert lines.common_lines(a, b, [5] * len(b), 5) == [k for k, line in enumerate(b) if line in a]


def test_benchmark_passages(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew strong potions at midnight"
    changed = item.replace("lazy", "sleepy")
    rows = [(1, f"Before. {item.upper()}! After that more text follows here."), (2, "nothing of that kind in this text at all"),
            (3, f"so {changed} it went"), (4, None), (5, ""), (6, " ".join(item.split()[:7])), (None, item)]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.benchmark_passages(table, benchmark, least=0.4).collect()}
    assert found[1, 7].start == 1 and found[1, 7].similarity == 1 and (2, 7) not in found and (6, 7) not in found
    assert [r.doc_id for r in contamination.benchmark_passages(table, benchmark).collect()] == [1]
    assert contamination.benchmark_passages(table.where("doc_id < 0"), benchmark).count() == 0


def test_surrogates(spark):
    # All persons, numbers and addresses are made up for the test.
    rows = [(1, "Ask Mrs. Anna Schmidt, a.schmidt@example.org, +1 (168) 555-5254 or 10.20.30.254."),
            (2, "Frau Schmidt: A.Schmidt@example.org; card 1234 5678 9012 3456, version 2.0."), (3, None), (4, ""), (4, "Господин Петров")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = surrogates.with_surrogates(table, "key").orderBy("doc_id", "n_entities").collect()
    assert [r.n_entities for r in got] == [4, 3, 0, 0, 1]
    one, two = got[0].text, got[1].text
    assert not re.search("(?i)schmidt|anna|555-5254|10.20.30.254|5678", one + two) and two.endswith("version 2.0.")
    assert re.search(r"Mrs\. (\w+) (\w+),", one)[1] in surrogates.GIVEN_NAMES["f latin"]
    assert re.search(r"Mrs\. \w+ (\w+),", one)[1] == re.search(r"Frau (\w+):", two)[1]
    mail = r"[\w.]+@[\w.]+\.org"
    assert re.search(mail, one)[0] == re.search(mail, two)[0].lower() and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", one)
    assert re.fullmatch(r"Господин [А-Я][а-я]+", got[4].text)
    entities = spark.range(400).select(F.lit("given f latin").alias("kind"), F.concat(F.lit("e"), "id").alias("entity"))
    assert surrogates.surrogate_table(entities, "key").select("surrogate").distinct().count() == 400


def test_surrogates_of_names_without_title_and_national_numbers(spark):
    # All persons and numbers are made up for the test.
    rows = [(1, "Mrs. Anna Schmidt called. Schmidt left, and Anna's car with SCHMIDT on it too."),
            (2, "Prof. Dr. Karl Maria von Lindberg spoke; Lindbergs talk was long. Schmidt is a word here."),
            (3, "Call (555) 234-5678, 555-234-5678, 030 1234567, 01 23 45 67 89 or 8 (495) 123-45-67."),
            (4, "On 05-12-2020 and 2020-10-11 it cost 1 234 567, version 0.12.3.")]
    got = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    given, surname = re.match(r"Mrs\. (\w+) (\w+) called", got[1].text).groups()
    assert got[1].text == f"Mrs. {given} {surname} called. {surname} left, and {given}'s car with {surname.upper()} on it too."
    assert "Schmidt" not in got[1].text and got[1].n_entities == 4
    surname = re.match(r"Prof\. Dr\. \w+ \w+ von (\w+) spoke", got[2].text)[1]
    assert not re.search("Karl|Maria|Lindberg", got[2].text) and got[2].text.endswith(f"; {surname}s talk was long. Schmidt is a word here.")
    assert got[3].n_entities == 5 and not re.search("234-5678|1234567|23 45 67|123-45", got[3].text)
    assert re.sub("[0-9]", "0", got[3].text) == re.sub("[0-9]", "0", rows[2][1])
    assert (got[4].text, got[4].n_entities) == (rows[3][1], 0)


def test_language_and_odd_texts(spark):
    english, german = "the house and the garden with the trees", "das haus und der garten mit den bäumen"
    model = language.fit_model({"de": [german] * 2, "en": [english] * 2})
    rows = [("The garden and THE house!", "en"), ("Der Garten und das Haus", "de"), (None, "und"), ("", "und"), ("12 + 3", "und"), ("garden " * 5000, "en")]
    table = spark.createDataFrame(rows, "text string, expected string").withColumn("l", language.language_column(spark, model))
    assert all(r.l.lang_pred == r.expected and 0 <= r.l.score <= 1 for r in table.collect())


def test_language_model_travels_without_its_tables(spark):
    letters = [chr(c) for c in range(0x61, 0x7B)] + list("äöüßéèàç")
    draw = random.Random(3)
    model = language.fit_model({name: ["".join(draw.choices(letters, k=4000))] for name in ("aa", "bb")})  # made-up languages
    tables = sum(table.nbytes for table in model.tables)
    assert 10 * len(pickle.dumps(replace(model))) < tables
    assert language.phrase_counts(pa.array(["häuser"]), replace(model))[1].tolist() == [len("häuser".encode())]


def test_one_language_table_is_held_at_a_time():
    draw = random.Random(4)
    languages = {f"l{k}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=4000))] for k in range(12)}  # made-up languages
    model = language.fit_model(languages)
    tracemalloc.start()
    try:
        counts, _ = language.phrase_counts(pa.array([text for text, in languages.values()]), model)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.argmin(axis=1).tolist() == list(range(12))
    assert peak < 4 * max(table.nbytes for table in model.tables)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left")
    right = lambda found, test: found.join(truth, "doc_id").where("held_out").agg(F.avg(F.expr(test).cast("int"))).first()[0]
    assert right(language.document_languages(spark, folder), "lang = lang_pred") > 0.97
    assert right(quality.document_quality(spark, folder), "quality = predicted") > 0.95


def test_bpe_matches_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    odd = ["aaaaaaa aaaa", "It's <|endoftext|>x <|ENDOFTEXT|>", "ΟΔΟΣ é É 12½", "\x1ca\x1fb", "ab" * 3000]
    rows = [(k, t) for k, t in enumerate([*texts(), *odd])]
    vocabulary = bpe.load_vocabulary()
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", bpe.encode_column(spark, vocabulary))
    for r in table.withColumn("back", bpe.decode_column(spark, vocabulary)).collect():
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == expected and r.back == library.decode(expected, skip_special_tokens=False)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    for table in (phrases.without_repeated_phrases(none), suffixes.without_repeated_bytes(none), minhash.near_duplicates(none),
                  lines.without_common_lines(none), surrogates.with_surrogates(none, "key"),
                  none.select(language.language_column(spark, language.learn_languages(none)))):
        assert table.count() == 0
    assert quality.learn_quality(none, none) == quality.ConstantQuality(0.5)
