WITH q AS (SELECT id, unnest(tags) AS tag FROM posts_all
           WHERE is_post AND post_type = '1' AND id IS NOT NULL AND tags IS NOT NULL),
     a AS (SELECT parent_id, score, owner_id FROM posts_all
           WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL AND score IS NOT NULL
             AND owner_id IS NOT NULL AND owner_id <> -1),
     s AS (SELECT a.owner_id, q.tag, CAST(sum(a.score) AS BIGINT) AS total_score, count(*) AS count
           FROM a JOIN q ON a.parent_id = q.id GROUP BY a.owner_id, q.tag)
SELECT owner_id, tag, total_score, count, total_score / count AS mean,
       row_number() OVER (PARTITION BY owner_id ORDER BY total_score / count DESC, tag COLLATE "C" ASC) AS tag_rank
FROM s
