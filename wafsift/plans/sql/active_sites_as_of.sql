WITH listed AS (
    SELECT domain, fetched_at, coalesce(replaced_at, TIMESTAMP 'infinity') AS replaced_at
    FROM page_listings JOIN downloads_in_force USING (fetch_id) WHERE archived AND kind = 'MA'
)
SELECT log_id, ts, host_name, count(domain) > 0 AS was_active
FROM flat_logs LEFT JOIN listed ON domain = host_name AND fetched_at <= ts AND ts < replaced_at
WHERE ts IS NOT NULL GROUP BY ALL
