-- Ids on two or more participants rows, and whether all their rows are equal.
SELECT Connect_ID, sum(n) AS rows, count(*) = 1 AS identical
FROM (
    SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID, d_821247024, d_831041022, d_663265240,
           d_207908218, d_224392018, d_451993790, d_187799450, d_449168732,
           d_521824358, d_442166669, d_703385619, d_634434746, d_892050548,
           D_284580415, D_728926441, D_907038282, D_970839481, D_379899229, d_569151507, count(*) AS n
    FROM participants
    WHERE Connect_ID IS NOT NULL
    GROUP BY ALL
)
GROUP BY Connect_ID
HAVING sum(n) >= 2
