from starwright.operators.joins import flatten_snowflake
from starwright.plans import tracks
from starwright.plans.extracts import filter_loaded_through
from tests.shop import FEB, JAN, track
from tests.support import collect_sorted_rows, source_tables


def test_only_new_track_versions_are_joined_to_parent_tables(spark, layer, monkeypatch):
    tables = source_tables(
        spark,
        album=[{"album_id": 3, "album_title": "Blue", "date_integration": JAN}],
        track=[
            track(1, album_id=3),
            track(2, album_id=3),
            track(2, FEB, "0.49", album_id=3),
        ],
    )
    joined_track_ids = []

    def flatten_snowflake_spy(df, parents):
        joined_track_ids.append(collect_sorted_rows(df, "nk_track_id"))
        return flatten_snowflake(df, parents)

    monkeypatch.setattr(tracks, "flatten_snowflake", flatten_snowflake_spy)
    for run_time in (JAN, FEB, FEB):
        tracks.load_tracks(
            filter_loaded_through(tables, run_time), layer, run_time.date()
        )
    assert joined_track_ids == [[(1,), (2,)], [(2,)], []]
    assert collect_sorted_rows(layer["dim_track"], "nk_track_id", "album_name") == [
        (1, "Blue"),
        (2, "Blue"),
        (2, "Blue"),
    ]
