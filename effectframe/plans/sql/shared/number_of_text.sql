if(
    regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(text AS DOUBLE)),
    TRY_CAST(text AS DOUBLE) + 0,
    NULL
)
