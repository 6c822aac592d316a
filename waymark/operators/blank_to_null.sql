-- The 15 current profile address columns trimmed of Unicode white space, '' made NULL.
SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID,
       nullif(trim(d_207908218, ws.chars), '') AS d_207908218,
       nullif(trim(d_224392018, ws.chars), '') AS d_224392018,
       nullif(trim(d_451993790, ws.chars), '') AS d_451993790,
       nullif(trim(d_187799450, ws.chars), '') AS d_187799450,
       nullif(trim(d_449168732, ws.chars), '') AS d_449168732,
       nullif(trim(d_521824358, ws.chars), '') AS d_521824358,
       nullif(trim(d_442166669, ws.chars), '') AS d_442166669,
       nullif(trim(d_703385619, ws.chars), '') AS d_703385619,
       nullif(trim(d_634434746, ws.chars), '') AS d_634434746,
       nullif(trim(d_892050548, ws.chars), '') AS d_892050548,
       nullif(trim(D_284580415, ws.chars), '') AS D_284580415,
       nullif(trim(D_728926441, ws.chars), '') AS D_728926441,
       nullif(trim(D_907038282, ws.chars), '') AS D_907038282,
       nullif(trim(D_970839481, ws.chars), '') AS D_970839481,
       nullif(trim(D_379899229, ws.chars), '') AS D_379899229
FROM participants, (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars) ws
