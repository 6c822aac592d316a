-- uses: unpivot_questionnaire, questionnaire_eligible
-- Each slot row paired with every questionnaire-eligible participants row of the same person.
SELECT u.Connect_ID, u.address_src_question_cid, u.address_nickname, u.street_num, u.street_name, u.apartment_num,
       coalesce(u.city, u.backup_city) AS city, coalesce(u.state, u.backup_state) AS state,
       coalesce(u.zip_code, u.backup_zip_code) AS zip_code, coalesce(u.country, u.backup_country) AS country,
       u.cross_street_1, u.cross_street_2
FROM unpivot_questionnaire u JOIN questionnaire_eligible e ON u.Connect_ID = e.Connect_ID
