WITH q AS (SELECT id, unnest(tags) AS tag FROM posts_all
           WHERE is_post AND post_type = '1' AND id IS NOT NULL AND tags IS NOT NULL),
     a AS (SELECT parent_id, score, owner_id FROM posts_all
           WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL AND score IS NOT NULL
             AND owner_id IS NOT NULL AND owner_id <> -1),
     t AS (SELECT a.owner_id, count(DISTINCT q.tag) AS distinct_tags FROM a JOIN q ON a.parent_id = q.id GROUP BY a.owner_id),
     s AS (SELECT owner_id, count(*) AS answers, CAST(sum(score) AS BIGINT) AS total_score FROM a GROUP BY owner_id)
SELECT s.owner_id, s.answers, s.total_score, coalesce(t.distinct_tags, 0) AS distinct_tags
FROM s LEFT JOIN t ON s.owner_id = t.owner_id
