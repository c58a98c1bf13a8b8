-- Every log with the owner of its client's address and whether its first host is active.
SELECT
    l.*, owner.asn, owner.org, provider, provider IS NOT NULL AS is_vps, hosted.org AS vps_provider,
    host_name IN (SELECT domain FROM active_ma_sites) AS on_active_site
FROM flat_logs l
LEFT JOIN client_asn_lookup owner USING (client_ip) LEFT JOIN hosting_networks hosted USING (network)
