-- uses: unpivot_questionnaire
-- Whether each slot holds any chosen value that is neither NULL nor ''.
SELECT Connect_ID, address_nickname,
    coalesce((street_num IS NOT NULL AND street_num <> '')
    OR (street_name IS NOT NULL AND street_name <> '')
    OR (apartment_num IS NOT NULL AND apartment_num <> '')
    OR (coalesce(city, backup_city) IS NOT NULL AND coalesce(city, backup_city) <> '')
    OR (coalesce(state, backup_state) IS NOT NULL AND coalesce(state, backup_state) <> '')
    OR (coalesce(zip_code, backup_zip_code) IS NOT NULL AND coalesce(zip_code, backup_zip_code) <> '')
    OR (coalesce(country, backup_country) IS NOT NULL AND coalesce(country, backup_country) <> '')
    OR (cross_street_1 IS NOT NULL AND cross_street_1 <> '')
    OR (cross_street_2 IS NOT NULL AND cross_street_2 <> ''), false) AS nonempty
FROM unpivot_questionnaire
