-- Every "name %weight%" token of the sheet, negative ones included.
WITH tokens AS (
    SELECT seq, unnest(list) AS text, generate_subscripts(list, 1) AS place
    FROM (SELECT seq, string_split(hobbies, ';') AS list FROM profile_sheet)
), parts AS (
    SELECT
        seq,
        place,
        trim(text, ${white_space}) AS token,
        regexp_extract(token, '%(-?\p{Nd}+)%\z', 1) AS digits,
        nullif(trim(left(token, -length(digits) - 2), ${white_space}), '') AS hobby_name
    FROM tokens
)
SELECT seq, place, hobby_name, try_cast(digits AS INTEGER) AS weight, digits LIKE '-%' AS has_sign
FROM parts
WHERE digits <> '' AND NOT contains(hobby_name, chr(10))
