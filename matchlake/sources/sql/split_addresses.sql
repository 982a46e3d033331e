WITH pieces AS (
    SELECT seq, [nullif(trim(piece, ${white_space}), '') FOR piece IN string_split(address, ',')] AS piece
    FROM profile_sheet
), words AS (
    SELECT *, regexp_extract(piece[1], '[^' || ${white_space} || ']+\z') AS last_word FROM pieces
), streets AS (
    SELECT *, nullif(trim(left(piece[1], length(piece[1]) - length(last_word)), ${white_space}), '') AS street
    FROM words
)
SELECT
    seq,
    CASE WHEN NOT contains(street, chr(10)) THEN street ELSE piece[1] END AS strasse,
    CASE WHEN NOT contains(street, chr(10)) THEN last_word END AS hausnummer,
    CASE WHEN regexp_full_match(piece[2], '\p{Nd}{4,5}') THEN piece[2] END AS plz,
    piece[3] AS ort
FROM streets
