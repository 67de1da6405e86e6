"""Game names resolved to apps, and explanations of recommendations, on small made-up rows."""

from datetime import datetime

from recspark.plans.combined import apps_by_name, export_interactions, library_interactions, resolved_export
from recspark.plans.purchase_play import collapse
from recspark.plans.reasons import reasons_of
from recspark.sources.feeds import load_play_log
from recspark.sources.tables import OWNED_GAMES, PLAY_LOG


def library(*rows):
    return [(user, 0, games and [(a, None, m, None, None) for a, m in games], datetime(2026, 1, 1)) for user, games in rows]


def test_names_resolve_whatever_their_case_and_white_space(spark):
    names = [(1, "Half\tLife "), (1, "half life"), (2, "Doom"), (3, " DOOM"), (4, ""), (5, None)]
    log = [("\tann ", " HALF  life\n", "Play ", 1.51, 0), ("ann", "half life", "play", 2.0, 0), ("ann", "Doom", "purchase", 1.0, 0),
           ("bob", "half life", "play", float("nan"), 0), ("eve", "half life", "play", -3.0, 0), ("eve", "", "play", 1.0, 0), ("eve", "Quake", "play", 1.0, 0)]
    apps = apps_by_name(spark.createDataFrame(names, "appid bigint, name string"))
    resolved = resolved_export(collapse(load_play_log(spark.createDataFrame(log * 2, PLAY_LOG))), apps)
    assert sorted(map(tuple, export_interactions(resolved).collect())) == [("export", "ann", 1, 120), ("export", "bob", 1, 0), ("export", "eve", 1, 0)]
    assert sorted((r.game_name, r.apps) for r in resolved.where("apps <> 1").collect()) == [("", 0), ("Doom", 2), ("Quake", 0)]


def test_library_takes_the_greatest_playtime_of_all_snapshots(spark):
    rows = library(("ann", [(1, 5), (2, -1), (None, 9)]), ("ann", [(1, 7), (3, None)]), ("bob", None), (None, [(1, 1)]))
    got = library_interactions(spark.createDataFrame(rows, OWNED_GAMES)).collect()
    assert sorted(map(tuple, got)) == [("library", "ann", 1, 7), ("library", "ann", 2, 0), ("library", "ann", 3, 0)]


def test_reasons_prefer_the_most_similar_played_game(spark):
    sets = spark.createDataFrame([(1, [0, 1]), (2, [0, 1]), (3, [0, 1]), (4, [0, 5]), (5, [9])], "iid bigint, i_idx array<int>")
    recs = spark.createDataFrame([("ann", 1, 1), ("ann", 2, 5), ("ann", 3, 77), ("new", 1, 1)], "user_id string, rank int, steam_appid bigint")
    owned = spark.createDataFrame(library(("ann", [(1, 9), (4, 9), (3, 9), (5, 0)]), ("ann", [(2, 9), (3, 9)])), OWNED_GAMES)
    got = {(r.user_id, r["rank"]): (r.because_appid, r.similarity and round(r.similarity, 9)) for r in reasons_of(recs, owned, sets).collect()}
    assert got == {("ann", 1): (2, 1.0), ("ann", 2): (None, None), ("ann", 3): (None, None), ("new", 1): (None, None)}
