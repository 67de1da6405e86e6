"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CROWDED_SHARE = 1000


def join_classes(rows: DataFrame, classes: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """Inner join of ``rows`` with their class; ``classes`` has each key once, with its number of rows in ``copies``.

    Keys with more than a thousandth of all rows number under a thousand, so
    their classes are broadcast and their rows stay where they are. The others
    are shuffled by key.
    """
    total = classes.agg(F.sum(copies)).first()[0] or 0
    crowded = F.col(copies) * CROWDED_SHARE > total
    few = F.broadcast(classes.where(crowded))
    others = rows.join(few.select(key), key, "left_anti").join(classes.where(~crowded).hint("shuffle_hash"), key)
    return rows.join(few, key).unionByName(others)
