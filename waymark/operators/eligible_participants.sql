-- Participants who may be contacted: id present, verified, no destruction request.
SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, d_821247024, d_831041022, d_663265240
FROM participants
WHERE Connect_ID IS NOT NULL AND d_821247024 = 197316935 AND d_831041022 = 104430631
