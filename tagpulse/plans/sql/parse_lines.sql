-- Parsed lines of {source}, in DuckDB SQL, independent of the Spark parser: every line
-- with is_post, the post columns and the decoded attributes used by the reports.
{name}_split AS (
    SELECT s.*,
        regexp_extract_all(s.value, '[ \t\r\n]([\p{L}_:][\p{L}\p{N}\p{M}_:.\-·]*)[ \t\r\n]*=[ \t\r\n]*("[^"]*"|''[^'']*'')', 1) AS _names,
        regexp_extract_all(s.value, '[ \t\r\n]([\p{L}_:][\p{L}\p{N}\p{M}_:.\-·]*)[ \t\r\n]*=[ \t\r\n]*("[^"]*"|''[^'']*'')', 2) AS _vals
    FROM {source} s
),
{name}_checked AS (
    SELECT *,
        coalesce(
            regexp_full_match(value, '[ \t\r\n]*<[\p{L}_:][\p{L}\p{N}\p{M}_:.\-·]*([ \t\r\n]+[\p{L}_:][\p{L}\p{N}\p{M}_:.\-·]*[ \t\r\n]*=[ \t\r\n]*("[^"<]*"|''[^''<]*''))*[ \t\r\n]*(/>|>[^<]*</[\p{L}_:][\p{L}\p{N}\p{M}_:.\-·]*[ \t\r\n]*>)[ \t\r\n]*')
            AND NOT regexp_matches(value, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
            AND (strpos(value, ']]>') = 0 OR regexp_matches(value, '/>[ \t\r\n]*$'))
            AND len(regexp_extract_all(value, '&')) = len(regexp_extract_all(value, '&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);'))
            AND coalesce(list_bool_and(list_transform(
                list_concat(
                    list_transform(regexp_extract_all(value, '&#x0*([0-9a-fA-F]+);', 1),
                        lambda h: CASE WHEN length(h) > 8 THEN -1 ELSE ('0x' || h)::BIGINT END),
                    list_transform(regexp_extract_all(value, '&#0*([0-9]+);', 1),
                        lambda d: CASE WHEN length(d) > 10 THEN -1 ELSE d::BIGINT END)),
                lambda c: c IN (9, 10, 13) OR c BETWEEN 32 AND 55295 OR c BETWEEN 57344 AND 65533 OR c BETWEEN 65536 AND 1114111)), true)
            AND len(list_distinct(_names)) = len(_names), false) AS is_post
    FROM {name}_split
),
{name}_raw AS (
    SELECT *,
        CASE WHEN is_post THEN _vals[list_position(_names, 'Id')] END AS r_id,
        CASE WHEN is_post THEN _vals[list_position(_names, 'PostTypeId')] END AS r_type,
        CASE WHEN is_post THEN _vals[list_position(_names, 'ParentId')] END AS r_parent,
        CASE WHEN is_post THEN _vals[list_position(_names, 'Score')] END AS r_score,
        CASE WHEN is_post THEN _vals[list_position(_names, 'OwnerUserId')] END AS r_owner,
        CASE WHEN is_post THEN _vals[list_position(_names, 'Tags')] END AS r_tags,
        CASE WHEN is_post THEN _vals[list_position(_names, 'CreationDate')] END AS r_created,
        CASE WHEN is_post THEN _vals[list_position(_names, 'LastActivityDate')] END AS r_lad
    FROM {name}_checked
),
{name}_norm AS (
    SELECT * REPLACE (
        regexp_replace(substr(r_id, 2, length(r_id) - 2), '\r\n?|[\t\n]', ' ', 'g') AS r_id,
        regexp_replace(substr(r_type, 2, length(r_type) - 2), '\r\n?|[\t\n]', ' ', 'g') AS r_type,
        regexp_replace(substr(r_parent, 2, length(r_parent) - 2), '\r\n?|[\t\n]', ' ', 'g') AS r_parent,
        regexp_replace(substr(r_score, 2, length(r_score) - 2), '\r\n?|[\t\n]', ' ', 'g') AS r_score,
        regexp_replace(substr(r_owner, 2, length(r_owner) - 2), '\r\n?|[\t\n]', ' ', 'g') AS r_owner,
        regexp_replace(substr(r_tags, 2, length(r_tags) - 2), '\r\n?|[\t\n]', ' ', 'g') AS r_tags,
        regexp_replace(substr(r_created, 2, length(r_created) - 2), '\r\n?|[\t\n]', ' ', 'g') AS r_created,
        regexp_replace(substr(r_lad, 2, length(r_lad) - 2), '\r\n?|[\t\n]', ' ', 'g') AS r_lad
    )
    FROM {name}_raw
),
{name}_decoded AS (
    SELECT * REPLACE (
        {decode_id} AS r_id, {decode_type} AS r_type, {decode_parent} AS r_parent,
        {decode_score} AS r_score, {decode_owner} AS r_owner, {decode_tags} AS r_tags,
        {decode_created} AS r_created, {decode_lad} AS r_lad
    )
    FROM {name}_norm
),
{name} AS (
    SELECT * EXCLUDE (_names, _vals, r_id, r_type, r_parent, r_score, r_owner, r_tags, r_created, r_lad),
        CASE WHEN regexp_full_match(r_id, '[+-]?[0-9]+') THEN TRY_CAST(r_id AS BIGINT) END AS id,
        r_type AS post_type,
        CASE WHEN regexp_full_match(r_parent, '[+-]?[0-9]+') THEN TRY_CAST(r_parent AS BIGINT) END AS parent_id,
        CASE WHEN regexp_full_match(r_score, '[+-]?[0-9]+') THEN TRY_CAST(r_score AS BIGINT) END AS score,
        CASE WHEN regexp_full_match(r_owner, '[+-]?[0-9]+') THEN TRY_CAST(r_owner AS BIGINT) END AS owner_id,
        r_owner AS owner_raw,
        regexp_extract_all(r_tags, '[^<>\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+') AS tags,
        r_created AS created_raw,
        r_lad AS last_activity_raw
    FROM {name}_decoded
)
