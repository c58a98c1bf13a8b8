-- Each successful archived download, with the time at which the next one of its page took over.
SELECT fetch_id,
       lead(fetched_at) OVER (PARTITION BY page_url ORDER BY fetched_at, fetch_id) AS replaced_at
FROM admin_page_history WHERE status_code = 200
