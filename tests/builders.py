"""Small hand-built inputs with the raw tables' shapes. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from waymark import slots as SL

PROFILE_COLUMNS = [c for k in SL.PROFILE_KINDS for c in k.columns]

HISTORY_ELEMENT = T.StructType(
    [T.StructField(SL.HISTORY_TIME_FIELD, T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PROFILE_COLUMNS]
)
PARTICIPANTS_SCHEMA = T.StructType(
    [T.StructField("Connect_ID", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in SL.STATUS_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in PROFILE_COLUMNS]
    + [T.StructField(SL.HISTORY_COLUMN, T.ArrayType(HISTORY_ELEMENT))]
)
QUESTIONNAIRE_COLUMNS = ["Connect_ID"] + [c for s in SL.QUESTIONNAIRE_SLOTS for c in s.columns]
QUESTIONNAIRE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in QUESTIONNAIRE_COLUMNS])

VERIFIED = SL.VERIFIED_CODE
NO_DESTRUCTION = SL.NO_DESTRUCTION_CODE
COMPLETE = SL.QUESTIONNAIRE_COMPLETE_CODE

KIND = {k.nickname.split("_")[2]: k for k in SL.PROFILE_KINDS}  # physical, mailing, alternative
SLOT = {s.nickname: s for s in SL.QUESTIONNAIRE_SLOTS}


def address(kind: str, line1=None, line2=None, city=None, state=None, zip_code=None) -> dict:
    return dict(zip(KIND[kind].columns, (line1, line2, city, state, zip_code)))


def element(updated, **addresses) -> dict:
    row = {c: None for c in HISTORY_ELEMENT.names}
    row[SL.HISTORY_TIME_FIELD] = updated
    for values in addresses.values():
        row.update(values)
    return row


def participant(cid, verified=VERIFIED, destruction=NO_DESTRUCTION, complete=COMPLETE, history=None, **addresses):
    row = {c: None for c in PARTICIPANTS_SCHEMA.names}
    row.update({"Connect_ID": cid, SL.VERIFIED_COLUMN: verified, SL.NO_DESTRUCTION_COLUMN: destruction,
                SL.QUESTIONNAIRE_STATUS_COLUMN: complete, SL.HISTORY_COLUMN: history})
    for values in addresses.values():
        row.update(values)
    return row


def slot(nickname, street_num=None, street_name=None, apartment_num=None, city=None, state=None,
         zip_code=None, country=None, backup_city=None, backup_state=None, backup_zip_code=None,
         backup_country=None, cross_street_1=None, cross_street_2=None) -> dict:
    s = SLOT[nickname]
    values = [street_num, street_name, apartment_num, city, state, zip_code, country,
              backup_city, backup_state, backup_zip_code, backup_country, cross_street_1, cross_street_2]
    return dict(zip(s.columns, values))


def response(cid, *slots) -> dict:
    row = {c: None for c in QUESTIONNAIRE_COLUMNS}
    row["Connect_ID"] = cid
    for values in slots:
        row.update(values)
    return row


def participants_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in PARTICIPANTS_SCHEMA.names) for r in rows], PARTICIPANTS_SCHEMA)


def questionnaire_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in QUESTIONNAIRE_COLUMNS) for r in rows], QUESTIONNAIRE_SCHEMA)


def golden_participants():
    """Person 1 passes every check; 2 has not completed the questionnaire; 3 is unverified;
    4 asked for destruction; a fifth row has no id."""
    physical = address("physical", "5 Oak Ave", "", "Rockville", "MD", "20850")
    return [
        participant(
            1,
            physical=physical,
            mailing=address("mailing", "PO Box 7", None, "Rockville", "MD", "20850"),
            history=[
                element("2024-01-02T03:04:05.678Z"),
                element("2024-02-03T04:05:06Z", physical=address("physical", "9 Elm Rd", None, "Boston", "MA", "02115")),
                element("2024-03-04 05:06:07", physical=physical),
            ],
        ),
        participant(2, complete=0, alternative=address("alternative", None, None, "\tSan José ")),
        participant(3, verified=0, physical=address("physical", "1 A St", None, "X", "Y", "1")),
        participant(4, destruction=0, physical=address("physical", "2 B St", None, "X", "Y", "2")),
        participant(None, physical=address("physical", "3 C St", None, "X", "Y", "3")),
    ]


def golden_questionnaire():
    return [
        response(
            "1",
            slot("home_address_01", street_num=" 12 ", street_name="Main St", backup_city="Bethesda",
                 state="MD", zip_code="20814"),
            slot("home_address_02", city="", backup_city="Reno"),
            slot("home_address_03", street_name="   "),
            slot("seasonal_address_01", backup_city="Portland", backup_state="ME"),
        ),
        response("2", slot("home_address_01", street_num="7", street_name="Pine St", city="Reno")),
        response("3", slot("home_address_01", street_num="8", street_name="Pine St", city="Reno")),
        response("4", slot("home_address_01", street_num="9", street_name="Pine St", city="Reno")),
        response(None, slot("home_address_01", street_num="10", street_name="Pine St", city="Reno")),
    ]


GOLDEN_HASHES = sorted([
    ("1", "home_address_01", None, "f7f7db594df934c10a4fe49aee71544c"),
    ("1", "seasonal_address_01", None, "b969138b2adae95303572b932863c7d6"),
    ("1", "user_profile_mailing_address", 0, "65221e50600ed716d798ba757dca5dcc"),
    ("1", "user_profile_physical_address", 0, "1e5917140b7f26eeefe22b2236fc0673"),
    ("1", "user_profile_physical_address", 2, "3f444d9d5ff1187c8d65c26e3045fecb"),
    ("1", "user_profile_physical_address", 3, "1e5917140b7f26eeefe22b2236fc0673"),
    ("2", "user_profile_alternative_address", 0, "f8fc343a21b68361b615c96de54a4d03"),
], key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))
