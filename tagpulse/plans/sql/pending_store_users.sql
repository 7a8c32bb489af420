WITH a AS (SELECT parent_id, score, owner_id FROM log_all
           WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL AND score IS NOT NULL
             AND owner_id IS NOT NULL AND owner_id <> -1),
     rows AS (SELECT a.owner_id, a.score FROM a JOIN (SELECT id, unnest(tags) AS tag FROM question_lookup) q ON a.parent_id = q.id)
SELECT owner_id, count(*) AS rows, CAST(sum(score) AS BIGINT) AS total_score
FROM rows WHERE owner_id NOT IN (SELECT owner_id FROM user_top_tag_store)
GROUP BY owner_id
