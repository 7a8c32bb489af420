WITH q AS (SELECT id, unnest(tags) AS tag FROM posts_all
           WHERE is_post AND post_type = '1' AND id IS NOT NULL AND tags IS NOT NULL),
     a AS (SELECT parent_id, score, owner_id FROM posts_all
           WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL AND score IS NOT NULL
             AND owner_id IS NOT NULL AND owner_id <> -1),
     s AS (SELECT a.owner_id, q.tag, sum(a.score) AS total_score, count(*) AS count
           FROM a JOIN q ON a.parent_id = q.id GROUP BY a.owner_id, q.tag),
     r AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY total_score / count DESC, tag) AS tag_rank FROM s),
     recomputed AS (SELECT owner_id, list(tag ORDER BY tag_rank) AS recomputed_tags FROM r WHERE tag_rank <= 3 GROUP BY owner_id),
     stored AS (SELECT owner_id, list_transform(tags, lambda e: e.tag) AS stored_tags FROM user_top_tag_store)
SELECT coalesce(stored.owner_id, recomputed.owner_id) AS owner_id, stored_tags, recomputed_tags
FROM stored FULL OUTER JOIN recomputed ON stored.owner_id = recomputed.owner_id
WHERE stored_tags IS DISTINCT FROM recomputed_tags
