SELECT * FROM behavior_windows
JOIN (SELECT domain AS host_name, count(*) AS n_links FROM active_ma_sites GROUP BY ALL)
USING (host_name)
