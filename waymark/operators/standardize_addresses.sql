-- uses: union_sources
-- The 11 address fields trimmed of Unicode white space (U+0009-000D, 0020, 0085, 00A0, 1680,
-- 2000-200A, 2028, 2029, 202F, 205F, 3000), with '' made NULL.
SELECT Connect_ID, ts_user_profile_updated, ts_address_delivered, address_src_question_cid, address_nickname,
       address_source, historical_order,
       nullif(trim(address_line_1, ws.chars), '') AS address_line_1,
       nullif(trim(address_line_2, ws.chars), '') AS address_line_2,
       nullif(trim(street_num, ws.chars), '') AS street_num,
       nullif(trim(street_name, ws.chars), '') AS street_name,
       nullif(trim(apartment_num, ws.chars), '') AS apartment_num,
       nullif(trim(city, ws.chars), '') AS city,
       nullif(trim(state, ws.chars), '') AS state,
       nullif(trim(zip_code, ws.chars), '') AS zip_code,
       nullif(trim(country, ws.chars), '') AS country,
       nullif(trim(cross_street_1, ws.chars), '') AS cross_street_1,
       nullif(trim(cross_street_2, ws.chars), '') AS cross_street_2
FROM union_sources, (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars) ws
