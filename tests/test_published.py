"""Current versions of published tables."""

from recspark.plans.training import upserted
from recspark.session import run_dir
from recspark.sources.lake import publish_table, read_current


def test_readers_find_the_version_published_last(spark):
    assert read_current(spark, "prices") is None
    for price in (3, 5):
        table = spark.createDataFrame([(1, price)], "game_idx INT, price INT")
        publish_table(table, "prices", f"{run_dir(spark, 'shop')}/prices")
        assert [tuple(r) for r in read_current(spark, "prices").collect()] == [(1, price)]


def test_upsert_replaces_rows_of_the_same_key(spark):
    state = spark.createDataFrame([(1, "a"), (2, "b")], "game_idx INT, name STRING")
    changes = spark.createDataFrame([(2, "B"), (3, "c")], "game_idx INT, name STRING")
    assert upserted(None, changes, "game_idx").count() == 2
    assert sorted(map(tuple, upserted(state, changes, "game_idx").collect())) == [(1, "a"), (2, "B"), (3, "c")]
