-- Questionnaire ids that match no participants row, with their responses.
SELECT Connect_ID, count(*) AS responses
FROM questionnaire
WHERE Connect_ID IS NOT NULL
  AND Connect_ID NOT IN (SELECT CAST(Connect_ID AS VARCHAR) FROM participants WHERE Connect_ID IS NOT NULL)
GROUP BY Connect_ID
