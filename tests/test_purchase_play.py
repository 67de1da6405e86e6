"""Silver table of the purchase/play export on small made-up rows."""

from recspark.plans.purchase_play import silver_of

COLLAPSED = "user_id string, game_name string, play_hours double, purchased boolean"


def owned(user, *games):
    return [(user, game, 1.0, True) for game in games]


def test_floors_count_all_rows_and_ids_only_kept_ones(spark):
    rows = [
        *owned("b", "Doom", "Quake", "Zork"), *owned("c", "Doom", "Quake", "Only c"),
        *owned("a", "Rare 1", "Rare 2", "Rare 3"),  # enough games, but none that others have
        *owned("d", "Zork", "Abzu"), *owned("e", "Abzu"),  # too few games; theirs count for the floor of games
        *owned(None, "Doom", "Quake", "Abzu"), *owned("f", None, "Doom", "Only f"), *owned("g", None, "Only g", "Zork"),
    ]
    silver = silver_of(spark.createDataFrame(rows, COLLAPSED))
    assert sorted((r.user_idx, r.user_id, r.game_idx, r.game_name) for r in silver.collect()) == [
        (0, "b", 0, "Doom"), (0, "b", 1, "Quake"), (0, "b", 2, "Zork"), (1, "c", 0, "Doom"), (1, "c", 1, "Quake"),
        (2, "f", 0, "Doom"), (3, "g", 2, "Zork")]
    assert silver_of(spark.createDataFrame([], COLLAPSED)).isEmpty()


def test_rows_are_collapsed_once(spark, tmp_path):
    path = str(tmp_path / "collapsed")
    spark.createDataFrame(owned("a", "x", "y", "z") + owned("b", "x", "y", "z"), COLLAPSED).write.parquet(path)
    silver = silver_of(spark.read.parquet(path))
    assert silver.count() == 6
    assert not [file for file in silver.inputFiles() if path in file]  # the result no longer computes its input again
