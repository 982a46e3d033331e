WITH synonyms AS (
    SELECT label, unnest(spellings) AS spelling
    FROM (VALUES
        ('männlich', ['m', 'männl.', 'männlich', 'mannlich']),
        ('weiblich', ['w', 'weibl.', 'weiblich']),
        ('nonbinary', ['nb', 'nonbinary', 'non-binary']),
        (NULL, ['none', 'null'])
    ) AS known (label, spellings)
), cells AS (
    SELECT
        seq,
        lower(nullif(trim(gender, ${white_space}), '')) AS own,
        lower(nullif(trim(interest, ${white_space}), '')) AS wanted,
        wanted IN ('mw', 'männlich/weiblich', 'männlich weiblich') AS wants_both
    FROM profile_sheet
)
SELECT
    seq,
    CASE WHEN g.spelling IS NULL THEN own ELSE g.label END AS geschlecht,
    CASE WHEN wants_both THEN 'männlich' WHEN i.spelling IS NULL THEN wanted ELSE i.label END AS interest_1,
    CASE WHEN wants_both THEN 'weiblich' END AS interest_2
FROM cells
LEFT JOIN synonyms g ON g.spelling = own
LEFT JOIN synonyms i ON i.spelling = wanted
