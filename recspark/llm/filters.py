"""How quality filters interact: what each removes in every order in which they could run.

Whether a document fails a filter does not depend on the order, so documents
are counted once per part and set of failed filters. A matrix of those sets
(0 where a filter fails, else a step that is never reached) is combined with
the filters' positions in every order by adding and taking the minimum: the
result is the step at which each set of documents goes in each order.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.tables import read_corpus
from recspark.session import materialize

FEW_WORDS, REPEATED_WORDS, CAPITALS, SIGNS, COPY = FILTERS = "ABCDE"
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Bit set of the filters that a text fails by itself (null counts as empty).

    A: under 50 words; B: fewer than 65 % distinct words; C: more than 5 % of
    the characters are A-Z; D: a character of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    conditions = {
        FEW_WORDS: F.size(words) < 50,
        REPEATED_WORDS: 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        CAPITALS: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        SIGNS: text.rlike("[#$%&*|]"),
    }
    return sum((F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in conditions.items()), F.lit(0))


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each set of failed filters is removed in each order; the number of filters if never.

    ``failed``: sets x filters, boolean; ``positions``: orders x filters, the place of each filter in each order.
    """
    never = failed.shape[1]
    return np.minimum((np.where(failed, 0, never)[:, None, :] + positions[None]).min(axis=2), never)


def audit_orders(part: str, sets: np.ndarray, weights: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """Rows of ``AUDIT`` for one part: ``sets`` are bit sets of failed filters, ``weights`` their documents, good and toxic ones."""
    n = len(filters)
    orders = np.array(list(itertools.permutations(range(n))))
    positions = np.argsort(orders, axis=1)
    failed = (sets[:, None] >> np.arange(n)) & 1 == 1
    steps = removal_steps(failed, positions)
    cells = steps + np.arange(len(orders)) * (n + 1)
    scattered = np.zeros((weights.shape[1], len(orders) * (n + 1)), np.int64)
    for total, weight in zip(scattered, weights.T, strict=True):
        np.add.at(total, cells, weight[:, None])
    removed, good, toxic = scattered.reshape(-1, len(orders), n + 1)[:, :, :n]
    documents = weights[:, 0]
    alone = failed.sum(axis=1) == 1
    shapley = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
    return pd.DataFrame({
        "part": part,
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1), len(orders)),
        "kept": (documents.sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": ((documents @ failed)[orders] - removed).ravel(),
        "unique_fails": ((documents * alone) @ failed)[orders].ravel(),
        "good_lost": good.ravel(),
        "toxic_lost": toxic.ravel(),
        "shapley": shapley[orders].ravel(),
    })


def filter_interactions(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What five text filters remove from each part of ``docs``, at every step of all 120 orders.

    Filters A to D are those of ``text_failures``; E fails every document but
    the first (by key) of those with the same text, wherever they stand.
    ``labels`` holds the key, quality and toxic; 1 marks good and toxic
    documents. Columns: kept after the step, removed by it, redundant (fail its
    filter but went earlier), unique_fails (fail no other filter), good_lost
    and toxic_lost (removed by it), shapley (removed by its filter, summed over
    all orders).

    Null text counts as empty, a null part as the empty string. Rows with a null
    key count as last and have no labels. A repeated row is a copy of the first
    one. Of repeated labels, any 1 counts. An empty table gives no rows.
    """
    marks = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.max(F.expr("int(quality = 1)")), F.lit(0)).alias("good"),
        F.coalesce(F.max(F.expr("int(toxic = 1)")), F.lit(0)).alias("toxic"),
    )
    judged = docs.select(
        F.col(key).alias("id"), F.coalesce(part, F.lit("")).alias("part"), text_failures(F.col(text)).alias("failed"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"),
    )
    judged = materialize(judged.join(marks, "id", "left").na.fill(0, ["good", "toxic"]), "judged")
    kind = ["part", "failed", "good", "toxic"]
    firsts = judged.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", *kind)).alias("first"))
    copy = F.lit(1 << FILTERS.index(COPY))
    # All documents count as copies at first; then the first one of each text is moved to the others.
    counts = judged.groupBy(kind).agg(F.count("*").alias("n")).withColumn("failed", F.col("failed") + copy)
    firsts = firsts.select("first.*").groupBy(kind).agg(F.count("*").alias("n"))
    counts = counts.unionByName(firsts).unionByName(firsts.withColumns({"failed": F.col("failed") + copy, "n": -F.col("n")}))
    sets = counts.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )

    def audit(rows: pd.DataFrame) -> pd.DataFrame:  # at most 32 rows a part
        return audit_orders(rows["part"].iloc[0], rows["failed"].to_numpy(), rows[["documents", "good", "toxic"]].to_numpy())

    return sets.groupBy("part").applyInPandas(audit, AUDIT)


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removal audit of the five filters over all documents, by source."""
    return filter_interactions(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


FILTER_INTERACTIONS_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
    list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
    row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id) > 1 AS copy
  FROM documents
), f AS (
  SELECT part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
    CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
    || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
    || CASE WHEN 100 * len(regexp_replace(t, '[^A-Z]', '', 'g')) > 5 * len(t) THEN 'C' ELSE '' END
    || CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END
    || CASE WHEN copy THEN 'E' ELSE '' END AS failed
  FROM d LEFT JOIN labels l USING (doc_id)
), s AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM f GROUP BY ALL
), l AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM l a, l b, l c, l d, l e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), r AS (
  SELECT *, coalesce(list_min(list_transform(string_split(nullif(failed, ''), ''), lambda x: instr(filter_order, x))), 6) AS gone
  FROM s, o
), steps AS (
  SELECT part, filter_order, CAST(step AS INT) AS step, filter_order[step] AS filter,
    sum(CASE WHEN gone > step THEN n ELSE 0 END) AS kept,
    sum(CASE WHEN gone = step THEN n ELSE 0 END) AS removed,
    sum(CASE WHEN gone < step AND contains(failed, filter_order[step]) THEN n ELSE 0 END) AS redundant,
    sum(CASE WHEN failed = filter_order[step] THEN n ELSE 0 END) AS unique_fails,
    sum(CASE WHEN gone = step THEN good ELSE 0 END) AS good_lost,
    sum(CASE WHEN gone = step THEN toxic ELSE 0 END) AS toxic_lost
  FROM r, (SELECT unnest([1, 2, 3, 4, 5]) AS step) GROUP BY ALL
)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
  CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
  CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
  CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley
FROM steps
"""
