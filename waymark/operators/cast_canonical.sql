-- Every profile history element's update time read as a UTC instant, with its 1-based position.
SELECT Connect_ID, CAST(pos AS BIGINT) AS historical_order,
       timezone('UTC', CAST(regexp_replace(e.d_371303487, 'Z$', '') AS TIMESTAMP)) AS ts_user_profile_updated
FROM (SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, unnest(d_569151507) AS e,
             generate_subscripts(d_569151507, 1) AS pos
      FROM participants)
