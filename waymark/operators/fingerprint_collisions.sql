-- uses: address_view
-- Fingerprints shared by more than one distinct tuple of hash inputs.
SELECT address_hash, count(DISTINCT (Connect_ID, address_src_question_cid, address_nickname, address_source,
                                     address_line_1, address_line_2, street_num, street_name, apartment_num,
                                     city, state, zip_code, country, cross_street_1, cross_street_2)) AS variants,
       count(*) AS rows
FROM address_view
GROUP BY address_hash
HAVING variants > 1
