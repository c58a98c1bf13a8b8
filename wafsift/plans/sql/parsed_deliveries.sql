-- Every distinct delivery with its typed fields and, if it is unusable, the reason.
WITH bodies AS (
    SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc FROM log_deliveries
), picked AS (
    SELECT *, json_extract(doc, [
        '/@timestamp', '/url', '/url/path', '/client/ip', '/client/geo/country_iso_code',
        '/host/name', '$.host.name[0]', '/http/request/method', '/http/request/referrer',
        '/user_agent/original', '/waf/log_type', '/waf/attack_description',
        '/http/response/status_code', '/http/request/bytes', '/http/response/bytes',
        '/waf/response_timetaken', '/waf/server_time']) AS found
    FROM bodies
), typed AS (
    SELECT *,
        [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN found] AS texts,
        [if(json_type(v) IN ('BIGINT', 'UBIGINT'), TRY_CAST(v AS BIGINT), NULL) FOR v IN found]
            AS numbers
    FROM picked
), timed AS (
    SELECT *, regexp_extract(
        texts[1], '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
        ['clock', 'sign', 'hours', 'minutes']) AS iso
    FROM typed
)
SELECT
    delivery_id, log_id, received_at, body,
    coalesce(
        TRY_CAST(iso.clock AS TIMESTAMP) - if(iso.sign = '-', -1, 1)
            * to_minutes(60 * ('0' || iso.hours)::INT + ('0' || iso.minutes)::INT),
        epoch_ms(if(numbers[1] BETWEEN -62135596800000 AND 253402300799999, numbers[1], NULL))) AS ts,
    texts[4] AS client_ip, texts[5] AS country, coalesce(texts[6], texts[7]) AS host_name,
    if(json_type(found[2]) = 'OBJECT' AND NOT json_exists(doc, '/url/path'),
       '', coalesce(texts[2], texts[3])) AS url_path,
    texts[8] AS method, texts[9] AS referrer, texts[10] AS user_agent, texts[11] AS log_type,
    texts[12] AS attack_description, TRY_CAST(numbers[13] AS INT) AS status_code,
    numbers[14] AS request_bytes, numbers[15] AS response_bytes,
    numbers[16] AS response_timetaken, numbers[17] AS server_time,
    CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
         WHEN doc IS NULL THEN 'bad_json'
         WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(found[1]), 'NULL') = 'NULL' THEN 'no_timestamp'
         WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
FROM timed
