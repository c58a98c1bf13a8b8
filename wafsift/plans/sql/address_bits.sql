-- Every valid client or network address as its family followed by its 32 or 128 bits.
WITH texts AS (
    SELECT client.ip AS address FROM waf_logs
    UNION SELECT split_part(network, '/', 1) FROM asn_networks
), sides AS (
    SELECT address, [[
        CASE WHEN regexp_full_match(piece, '[0-9a-fA-F]{1,4}')
             THEN lpad(bin(TRY_CAST('0x' || piece AS INT)), 16, '0')
             WHEN regexp_full_match(piece || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
             THEN array_to_string(
                 [lpad(bin(TRY_CAST(octet AS INT)), 8, '0') FOR octet IN string_split(piece, '.')], '')
             ELSE '?' END
        FOR piece IN if(side = '', [], string_split(side, ':'))]
        FOR side IN string_split(address, '::')] AS pieces
    FROM texts WHERE NOT regexp_matches(address, '\..*:')
), joined AS (
    SELECT address, len(pieces) AS n_sides,
           coalesce(array_to_string(pieces[1], ''), '') AS head,
           coalesce(array_to_string(pieces[2], ''), '') AS tail
    FROM sides
)
SELECT address,
    CASE WHEN NOT contains(address, ':') AND length(head) = 32 THEN '4' || head
         WHEN n_sides = 1 AND length(head) = 128 THEN '6' || head
         WHEN n_sides = 2 AND length(head || tail) < 128
         THEN '6' || head || repeat('0', 128 - length(head || tail)) || tail END AS bits
FROM joined WHERE NOT contains(head || tail, '?')
