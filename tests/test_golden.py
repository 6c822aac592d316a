import datetime as dt

from builders import GOLDEN_HASHES, golden_participants, golden_questionnaire, participants_df, questionnaire_df

from waymark.operators.standardize import address_view

AS_OF = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _key(r):
    return (r[0], r[1], -1 if r[2] is None else r[2])


def test_golden_view_rows_and_hashes(spark):
    view = address_view(
        participants_df(spark, golden_participants()), questionnaire_df(spark, golden_questionnaire()), AS_OF
    )
    got = sorted(
        [(r.Connect_ID, r.address_nickname, r.historical_order, r.address_hash) for r in view.collect()], key=_key
    )
    assert got == GOLDEN_HASHES


def test_golden_values_are_cleaned(spark):
    view = address_view(
        participants_df(spark, golden_participants()), questionnaire_df(spark, golden_questionnaire()), AS_OF
    )
    rows = {(r.Connect_ID, r.address_nickname, r.historical_order): r for r in view.collect()}
    home = rows[("1", "home_address_01", None)]
    assert (home.street_num, home.street_name, home.city, home.state, home.zip_code) == (
        "12", "Main St", "Bethesda", "MD", "20814")
    assert home.address_source == "module4" and home.ts_user_profile_updated is None
    assert rows[("2", "user_profile_alternative_address", 0)].city == "San José"
    physical = rows[("1", "user_profile_physical_address", 0)]
    assert physical.address_line_2 is None  # '' became NULL
    history = rows[("1", "user_profile_physical_address", 3)]
    assert history.ts_user_profile_updated == dt.datetime(2024, 3, 4, 5, 6, 7)
    assert rows[("1", "user_profile_physical_address", 2)].ts_user_profile_updated == dt.datetime(2024, 2, 3, 4, 5, 6)
    assert all(r.ts_address_delivered == dt.datetime(2025, 2, 1) for r in rows.values())


def test_repeated_participant_doubles_questionnaire_rows(spark):
    people = golden_participants()
    people.append(dict(people[0]))
    view = address_view(participants_df(spark, people), questionnaire_df(spark, golden_questionnaire()), AS_OF)
    assert view.count() == 13
