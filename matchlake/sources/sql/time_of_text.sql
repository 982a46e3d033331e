CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_cast(text || CASE
        WHEN length(text) = 10 THEN ' 00:00:00Z'
        WHEN regexp_matches(text, '(Z|[+-]\d\d:\d\d)\z') THEN ''
        ELSE 'Z'
    END AS TIMESTAMPTZ)
END
