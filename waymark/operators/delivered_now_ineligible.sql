-- Metadata rows of people who are not eligible today.
SELECT * FROM address_delivery_metadata
WHERE Connect_ID NOT IN (
    SELECT CAST(Connect_ID AS VARCHAR) FROM participants
    WHERE Connect_ID IS NOT NULL AND d_821247024 = 197316935 AND d_831041022 = 104430631
)
