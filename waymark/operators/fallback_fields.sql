-- uses: unpivot_questionnaire
-- Each slot's city, state, zip and country: the primary value unless it is NULL, else the backup.
SELECT Connect_ID, address_nickname, coalesce(city, backup_city) AS city, coalesce(state, backup_state) AS state,
       coalesce(zip_code, backup_zip_code) AS zip_code, coalesce(country, backup_country) AS country
FROM unpivot_questionnaire
