SELECT id, CAST(pos - 1 AS INTEGER) AS pos, tags[pos] AS tag
FROM (SELECT id, tags, unnest(range(1, len(tags) + 1)) AS pos
      FROM posts_all WHERE is_post AND post_type = '1' AND tags IS NOT NULL AND len(tags) > 0)
