WITH o AS (SELECT "partition", "offset", ts,
                  max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
           FROM post_log)
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE ts < before) AS late_records
FROM o GROUP BY "partition"
