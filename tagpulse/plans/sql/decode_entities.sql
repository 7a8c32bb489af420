-- One-pass XML entity decoding of {x}: the text between references, each followed by
-- the character its reference stands for.
CASE WHEN strpos({x}, '&') = 0 THEN {x} ELSE array_to_string(list_transform(
    regexp_split_to_array({x}, '&[^;]*;'),
    lambda piece, i: piece || coalesce(list_transform(regexp_extract_all({x}, '&([^;]*);', 1),
        lambda r: CASE r WHEN 'lt' THEN '<' WHEN 'gt' THEN '>' WHEN 'amp' THEN '&' WHEN 'quot' THEN '"' WHEN 'apos' THEN ''''
            ELSE chr(CASE WHEN starts_with(r, '#x') THEN ('0x' || substr(r, 3))::INTEGER ELSE substr(r, 2)::INTEGER END) END)[i], '')),
    '') END
