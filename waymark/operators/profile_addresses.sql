-- Raw profile address rows of eligible participants: 3 kinds, current (position 0) and
-- every history element (1-based position, update time read as UTC).
WITH
    eligible AS (
        SELECT * FROM participants
        WHERE Connect_ID IS NOT NULL AND d_821247024 = 197316935 AND d_831041022 = 104430631
    ),
    history AS (
        SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, unnest(d_569151507) AS e,
               generate_subscripts(d_569151507, 1) AS pos
        FROM eligible
    ),
    profile_candidates AS (
        SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, CAST(NULL AS TIMESTAMPTZ) AS ts_user_profile_updated, '207908218' AS address_src_question_cid, 'user_profile_physical_address' AS address_nickname, CAST(0 AS BIGINT) AS historical_order, d_207908218 AS address_line_1, d_224392018 AS address_line_2, d_451993790 AS city, d_187799450 AS state, d_449168732 AS zip_code FROM eligible
        UNION ALL SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, CAST(NULL AS TIMESTAMPTZ) AS ts_user_profile_updated, '521824358' AS address_src_question_cid, 'user_profile_mailing_address' AS address_nickname, CAST(0 AS BIGINT) AS historical_order, d_521824358 AS address_line_1, d_442166669 AS address_line_2, d_703385619 AS city, d_634434746 AS state, d_892050548 AS zip_code FROM eligible
        UNION ALL SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, CAST(NULL AS TIMESTAMPTZ) AS ts_user_profile_updated, '284580415' AS address_src_question_cid, 'user_profile_alternative_address' AS address_nickname, CAST(0 AS BIGINT) AS historical_order, D_284580415 AS address_line_1, D_728926441 AS address_line_2, D_907038282 AS city, D_970839481 AS state, D_379899229 AS zip_code FROM eligible
        UNION ALL SELECT Connect_ID, timezone('UTC', CAST(regexp_replace(e.d_371303487, 'Z$', '') AS TIMESTAMP)) AS ts_user_profile_updated, '207908218' AS address_src_question_cid, 'user_profile_physical_address' AS address_nickname, CAST(pos AS BIGINT) AS historical_order, e.d_207908218 AS address_line_1, e.d_224392018 AS address_line_2, e.d_451993790 AS city, e.d_187799450 AS state, e.d_449168732 AS zip_code FROM history
        UNION ALL SELECT Connect_ID, timezone('UTC', CAST(regexp_replace(e.d_371303487, 'Z$', '') AS TIMESTAMP)) AS ts_user_profile_updated, '521824358' AS address_src_question_cid, 'user_profile_mailing_address' AS address_nickname, CAST(pos AS BIGINT) AS historical_order, e.d_521824358 AS address_line_1, e.d_442166669 AS address_line_2, e.d_703385619 AS city, e.d_634434746 AS state, e.d_892050548 AS zip_code FROM history
        UNION ALL SELECT Connect_ID, timezone('UTC', CAST(regexp_replace(e.d_371303487, 'Z$', '') AS TIMESTAMP)) AS ts_user_profile_updated, '284580415' AS address_src_question_cid, 'user_profile_alternative_address' AS address_nickname, CAST(pos AS BIGINT) AS historical_order, e.D_284580415 AS address_line_1, e.D_728926441 AS address_line_2, e.D_907038282 AS city, e.D_970839481 AS state, e.D_379899229 AS zip_code FROM history
    ),
    profile_rows AS (
        SELECT Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname,
               'user_profile' AS address_source, historical_order, address_line_1, address_line_2,
               CAST(NULL AS VARCHAR) AS street_num, CAST(NULL AS VARCHAR) AS street_name,
               CAST(NULL AS VARCHAR) AS apartment_num, city, state, zip_code, CAST(NULL AS VARCHAR) AS country,
               CAST(NULL AS VARCHAR) AS cross_street_1, CAST(NULL AS VARCHAR) AS cross_street_2
        FROM profile_candidates
        WHERE (address_line_1 IS NOT NULL AND address_line_1 <> '') OR (address_line_2 IS NOT NULL AND address_line_2 <> '') OR (city IS NOT NULL AND city <> '') OR (state IS NOT NULL AND state <> '') OR (zip_code IS NOT NULL AND zip_code <> '')
    )
SELECT Connect_ID, ts_user_profile_updated, $as_of AS ts_address_delivered, address_src_question_cid,
       address_nickname, address_source, historical_order, address_line_1, address_line_2,
       street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2
FROM profile_rows
