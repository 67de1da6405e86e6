"""Web archives, filter interactions and token alignment on small, made-up rows that include odd ones."""

import collections
import gzip
import hashlib
import io
import itertools
import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recspark.llm import alignment, filters, warc
from recspark.llm.uneven import join_classes
from recspark.oracle import diff

DOCS = "doc_id long, text string, source string, digest string, copies string"


def test_sql_of_pages_and_filters(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        data = os.path.join(data_root, folder)
        assert diff(warc.archived_pages(spark, data), warc.ARCHIVED_PAGES_SQL, data, tables=["pages"]) is None
        found = filters.document_filter_interactions(spark, data)
        assert diff(found, filters.FILTER_INTERACTIONS_SQL, data, tables=["documents", "labels"]) is None


# ---------------------------------------------------------------- archives

PAGES = [
    (1, "http://a.example/", "x" * 1200), (2, "http://b.example/ä b\r\nWARC-Type: revisit", "x" * 1200), (3, None, "x" * 1200),
    (3, None, "x" * 1200), (4, "u", "x" * 999), (5, "u", "x" * 999), (6, "u", None), (7, "u", ""), (None, "u", "x" * 1200),
    (8, "u", "é" * 500), (9, "u", "é" * 500), (10, "u", "\r\n\r\nWARC/1.1\r\n" * 100_000), (10, "u", "another text of a repeated key" * 50),
]


def test_archives_give_pages_back(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("payload", F.lit("clash")).repartition(3)
    written = warc.write_archives(pages, f"file://{tmp_path}/streams", archive_bytes=3000)
    assert written.agg(F.sum("records")).first()[0] == len(PAGES) and written.count() > 1
    normal = warc.normalise_archives(written, f"file://{tmp_path}/records")
    got = collections.Counter(tuple(r) for r in warc.read_archives(normal).collect())
    expected = collections.Counter()
    for page, url, html in PAGES:
        payload = (html or "").encode()
        last = max(p for p, _, h in PAGES if p is not None and (h or "") == (html or ""))
        revisit = page is not None and len(payload) >= 1000 and page < last
        url = None if url is None else url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        kind = ("revisit", last) if revisit else ("response", None)
        expected[(page, url, *kind, len(payload), hashlib.sha1(payload).hexdigest(), None if revisit else payload)] += 1
    assert got == expected
    empty = warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")
    assert warc.read_archives(warc.normalise_archives(empty, f"file://{tmp_path}/none")).count() == 0


def test_every_record_becomes_a_member():
    records = [warc.page_record(k, "u", b"text\r\n" * k, None, "2026-01-01T00:00:00Z") for k in range(5)]
    whole, out = gzip.compress(b"".join(records)), io.BytesIO()
    found = list(warc.normalise(io.BytesIO(whole), out))
    for record, (offset, length, _) in zip(records, found, strict=True):
        assert gzip.decompress(out.getvalue()[offset : offset + length]) == record
    again = io.BytesIO()
    assert [x[:2] for x in warc.normalise(io.BytesIO(out.getvalue()), again)] == [x[:2] for x in found]
    for cut in (b"".join(records)[:-10], records[0][:40]):
        with pytest.raises(ValueError, match="ends inside"):
            list(warc.normalise(io.BytesIO(gzip.compress(cut)), io.BytesIO()))


# ---------------------------------------------------------------- filters


def filter_rows():
    long = " ".join(f"w{k}" for k in range(60))
    texts = [long, long, long + " #", "AB " * 60, "few words", None, "", long.upper(), long + "\x0b&\t", "é " * 50, long, None]
    return [(k // 2 if k > 9 else k, t, [None, "", "web"][k % 3]) for k, t in enumerate(texts)] + [(None, long, "web")]


def test_filter_interactions_follow_every_order(spark):
    rows = filter_rows()
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS).repartition(4)
    labels = [(0, 1, 0), (1, 1, 1), (2, None, 1), (2, 1, None), (3, 0, 0), (None, 1, 1), (99, 1, 1)]
    got = filters.filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    failed, seen = [], set()
    for k, text, part in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), text in seen]
        seen.add(text)
        own = [x for x in labels if x[0] == k and k is not None]
        failed.append((part or "", {f for f, x in zip("ABCDE", fails, strict=True) if x}, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    expected, shares = {}, collections.Counter()
    for part, order in itertools.product(["", "web"], map("".join, itertools.permutations("ABCDE"))):
        left = [x for x in failed if x[0] == part]
        for step, name in enumerate(order, 1):
            gone = [x for x in left if name in x[1]]
            left = [x for x in left if name not in x[1]]
            failing = [x[1] for x in failed if x[0] == part and name in x[1]]
            shares[part, name] += len(gone)
            expected[part, order, step] = [
                len(left), len(gone), len(failing) - len(gone), sum(x == {name} for x in failing), sum(x[2] for x in gone), sum(x[3] for x in gone)]
    assert len(got) == len(expected)
    for r in got:
        assert list(r[3:]) == [*expected[r.part, r.filter_order, r.step], shares[r.part, r.filter_order[r.step - 1]]]


def test_filter_interactions_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filters.filter_interactions(spark.createDataFrame([], DOCS), labels).count() == 0


# ---------------------------------------------------------------- token alignment


def alignment_rows():
    texts = [
        "Hello world, hello token alignment!", "Hello world, hello token alignment!", "  two  spaces ", "tab\t and\x0b other 　spaces \n", "x ", " ",
        "<|endoftext|> <s> <unk> <0x41>", "naïve Straße 東京 🙂 ", "a mark ▁ that is lost", "", None, "nospace" * 3000, "Hello there " * 400, "\x00 \x1c a",
    ]
    return [*enumerate(texts), (None, "Hello world"), (3, "Hello world")]


def whole_text_alignment(rows, folder):
    """The measures from encoding whole texts, with boundaries as sets of byte offsets."""
    a_model = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    with open(os.path.join(folder, alignment.BYTE_FILE)) as a, open(os.path.join(folder, alignment.PIECE_FILE), "rb") as b:
        data = alignment.Aligner(a.read(), b.read())
    found, holders = [], collections.Counter()
    for _, text in rows:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        if not text or any(b"".join(t[i] for i in x) != (" " + text).encode() for t, x in ((data.a_bytes, a), (data.b_bytes, b))):
            found.append(None)
            continue
        ends = [np.cumsum([sizes[i] for i in x]) for sizes, x in ((data.sizes[0], a), (data.sizes[1], b))]
        cuts, all_ends = np.intersect1d(*ends), np.union1d(*ends)
        links = [(a[i], b[j]) for i, j in zip(*(np.searchsorted(x, all_ends) for x in ends), strict=True)]
        sides = [[",".join(map(str, part)) for part in np.split(ids, np.searchsorted(x, cuts)[:-1] + 1)] for ids, x in zip((a, b), ends, strict=True)]
        groups = ";".join(f"{x}|{y}" for x, y in zip(*sides, strict=True))
        holders.update(set(links))
        found.append((len(a), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest()))
    best = collections.Counter()
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    for (key, _), x in zip(rows, found, strict=True):
        yield (key, 0, 0, 0, 0, 0, 0, "") if x is None else (
            key, *x[:3], len(x[3]), sum(holders[link] == best[link[0]] for link in x[3]), sum(holders[link] for link in x[3]), x[4])


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_token_alignments(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block)
    rows = alignment_rows()
    docs = spark.createDataFrame([(k, t, "x", "y", "z") for k, t in rows], DOCS).repartition(3)
    got = collections.Counter(map(tuple, alignment.token_alignments(docs).collect()))
    expected = collections.Counter(whole_text_alignment(rows, os.environ["TOKENIZER_DIR"]))
    assert got == expected
    assert sum(x[1] == 0 for x in expected.elements()) == 3
    assert alignment.token_alignments(docs.limit(0)).count() == 0


def test_crowded_and_other_keys_join_alike(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") < 3000, F.lit(0)).otherwise(F.col("id")).alias("k"))
    classes = rows.groupBy("k").agg(F.count("*").alias("copies"), F.min("id").alias("first")).where("k % 5 != 1")
    got = join_classes(rows, classes, "k").select("id", "first").collect()
    assert sorted(map(tuple, got)) == [(i, 0 if i < 3000 else i) for i in range(6000) if i < 3000 or i % 5 != 1]
