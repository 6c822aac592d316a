-- One row per profile history element with its 0-based position and raw update time.
SELECT Connect_ID, CAST(pos - 1 AS BIGINT) AS element_position, e.d_371303487 AS d_371303487
FROM (SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, unnest(d_569151507) AS e,
             generate_subscripts(d_569151507, 1) AS pos
      FROM participants)
