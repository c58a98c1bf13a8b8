-- The latest accepted delivery of each log.
SELECT log_id, delivery_id, ts::DATE AS log_date,
       * EXCLUDE (log_id, delivery_id, received_at, body, reason)
FROM parsed_deliveries WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC, delivery_id DESC) = 1
