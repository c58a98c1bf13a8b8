SELECT
    kind, link, domain, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) AS n_fetches, bool_or(replaced_at IS NULL) AS is_current
FROM page_listings JOIN downloads_in_force USING (fetch_id) WHERE archived GROUP BY ALL
