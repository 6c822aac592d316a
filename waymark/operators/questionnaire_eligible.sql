-- Eligible participants who also completed the questionnaire.
SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, d_821247024, d_831041022, d_663265240
FROM participants
WHERE Connect_ID IS NOT NULL AND d_821247024 = 197316935 AND d_831041022 = 104430631
  AND d_663265240 = 231311385
