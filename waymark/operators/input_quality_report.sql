-- uses: history_time_order_breaks
-- Counts of each input problem that drops, multiplies or breaks address rows.
SELECT 'participants_null_id' AS check_name, count(*) FILTER (WHERE Connect_ID IS NULL) AS count FROM participants
UNION ALL
SELECT 'participants_extra_rows', count(Connect_ID) - count(DISTINCT Connect_ID) FROM participants
UNION ALL
SELECT 'questionnaire_null_id', count(*) FILTER (WHERE Connect_ID IS NULL) FROM questionnaire
UNION ALL
SELECT 'questionnaire_extra_rows', count(Connect_ID) - count(DISTINCT Connect_ID) FROM questionnaire
UNION ALL
SELECT 'questionnaire_orphan_rows', count(*) FROM questionnaire
WHERE Connect_ID IS NOT NULL
  AND Connect_ID NOT IN (SELECT CAST(Connect_ID AS VARCHAR) FROM participants WHERE Connect_ID IS NOT NULL)
UNION ALL
SELECT 'history_null_time', count(*) FILTER (WHERE t IS NULL)
FROM (SELECT unnest(d_569151507).d_371303487 AS t FROM participants)
UNION ALL
SELECT 'history_bad_time', count(*) FILTER (
    WHERE t IS NOT NULL
      AND (NOT regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
           OR try_cast(regexp_replace(t, 'Z$', '') AS TIMESTAMP) IS NULL))
FROM (SELECT unnest(d_569151507).d_371303487 AS t FROM participants)
UNION ALL
SELECT 'history_out_of_order', count(*) FROM history_time_order_breaks
