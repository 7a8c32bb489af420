SELECT CASE WHEN owner_raw IS NULL THEN 'missing' WHEN owner_raw = '' THEN 'empty'
            WHEN NOT regexp_full_match(owner_raw, '[+-]?[0-9]+') THEN 'invalid' WHEN owner_id = -1 THEN 'minus_one'
            WHEN owner_id = 0 THEN 'zero' ELSE 'user' END AS owner_kind,
       count(*) AS answers
FROM posts_all WHERE is_post AND post_type = '2'
GROUP BY 1
