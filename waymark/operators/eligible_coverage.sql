-- uses: address_view, new_addresses
-- Eligible people, people with addresses, delivered, new rows and people waiting.
SELECT
    (SELECT count(DISTINCT Connect_ID) FROM participants
     WHERE Connect_ID IS NOT NULL AND d_821247024 = 197316935 AND d_831041022 = 104430631) AS eligible_people,
    (SELECT count(DISTINCT Connect_ID) FROM address_view) AS people_with_addresses,
    (SELECT count(DISTINCT CAST(p.Connect_ID AS VARCHAR)) FROM participants p
     WHERE p.Connect_ID IS NOT NULL AND p.d_821247024 = 197316935 AND p.d_831041022 = 104430631
       AND CAST(p.Connect_ID AS VARCHAR) IN (SELECT Connect_ID FROM address_delivery_metadata)) AS people_delivered,
    (SELECT count(*) FROM new_addresses) AS new_rows,
    (SELECT count(DISTINCT Connect_ID) FROM new_addresses) AS people_waiting
