SELECT network, asn, org, min(provider) AS provider
FROM asn_networks JOIN vps_providers ON contains(lower(org), lower(provider)) GROUP BY ALL
