WITH prefixes AS (
    SELECT network, asn, org, bits[:size + 1] AS prefix
    FROM (SELECT *, TRY_CAST(regexp_extract(network, '^[^/]*/(\d+)$', 1) AS INT) AS size
          FROM asn_networks)
    JOIN address_bits ON address = split_part(network, '/', 1) WHERE size < length(bits)
), matches AS (
    SELECT address AS client_ip, network, asn, org
    FROM (SELECT address, bits[:unnest(range(1, length(bits) + 1))] AS prefix
          FROM address_bits WHERE address IN (SELECT client.ip FROM waf_logs))
    JOIN prefixes USING (prefix)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY length(prefix) DESC, network) = 1
)
SELECT * FROM (SELECT DISTINCT client_ip FROM flat_logs WHERE client_ip <> '')
LEFT JOIN matches USING (client_ip)
