-- Conversations that no other continues, as training texts (DuckDB dialect).
WITH turns AS (
  SELECT DISTINCT conv_id, turn IS NOT NULL AS numbered, coalesce(turn, 0) AS turn,
         coalesce(role, 'user') AS role, coalesce(text, '') AS text
  FROM conversations WHERE conv_id IS NOT NULL
), whole AS (
  SELECT conv_id, list({'role': role, 'text': text} ORDER BY numbered, turn, role, text) AS turns
  FROM turns GROUP BY conv_id
), beginnings AS (
  SELECT DISTINCT turns[1:u.n] AS turns FROM whole, LATERAL (SELECT unnest(range(1, len(whole.turns))) AS n) AS u
)
SELECT min(conv_id) AS conv_id, len(turns) AS n_turns,
       array_to_string(list_transform(turns, lambda t: '<|im_start|>' || replace(t.role, '<|im_', '<| im_') || chr(10)
         || replace(t.text, '<|im_', '<| im_') || '<|im_end|>' || chr(10)), '') AS text
FROM whole
WHERE turns NOT IN (SELECT turns FROM beginnings)
GROUP BY turns
