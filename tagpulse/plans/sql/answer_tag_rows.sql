WITH q AS (SELECT id, unnest(tags) AS tag FROM posts_all
           WHERE is_post AND post_type = '1' AND id IS NOT NULL AND tags IS NOT NULL),
     a AS (SELECT parent_id, score, owner_id FROM posts_all
           WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL AND score IS NOT NULL
             AND owner_id IS NOT NULL AND owner_id <> -1)
SELECT a.owner_id, a.score, q.tag FROM a JOIN q ON a.parent_id = q.id
