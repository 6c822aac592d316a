-- History elements updated earlier than the nearest earlier element with an update time.
WITH
    rows AS (
        SELECT row_number() OVER () AS row_id, CAST(Connect_ID AS VARCHAR) AS Connect_ID, d_569151507
        FROM participants WHERE Connect_ID IS NOT NULL
    ),
    elements AS (
        SELECT row_id, Connect_ID, generate_subscripts(d_569151507, 1) AS pos,
               timezone('UTC', CAST(regexp_replace(unnest(d_569151507).d_371303487, 'Z$', '') AS TIMESTAMP)) AS t
        FROM rows
    ),
    previous AS (
        SELECT Connect_ID, pos, t,
               last_value(t IGNORE NULLS) OVER (PARTITION BY row_id ORDER BY pos
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
        FROM elements
    )
SELECT Connect_ID, CAST(pos AS BIGINT) AS historical_order, t AS ts_user_profile_updated, p AS previous_updated
FROM previous
WHERE t < p
