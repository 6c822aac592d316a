-- uses: address_view
-- Eligible people with no row in the address view.
SELECT DISTINCT CAST(Connect_ID AS VARCHAR) AS Connect_ID
FROM participants
WHERE Connect_ID IS NOT NULL AND d_821247024 = 197316935 AND d_831041022 = 104430631
  AND CAST(Connect_ID AS VARCHAR) NOT IN (SELECT Connect_ID FROM address_view)
