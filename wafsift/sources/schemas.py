"""Declared schemas of the input tables. A field that a file lacks is read as null."""

SCHEMAS = {
    "waf_logs": """
        log_id bigint, ts timestamp_ntz, ingested_at timestamp_ntz,
        client struct<ip: string, geo: struct<country_iso_code: string>>,
        host struct<name: array<string>>,
        url struct<path: string>,
        http struct<request: struct<method: string, bytes: bigint, referrer: string>,
                    response: struct<status_code: int, bytes: bigint>>,
        user_agent struct<original: string>,
        waf struct<log_type: string, attack_description: string,
                   response_timetaken: bigint, server_time: bigint>""",
    "log_deliveries": "delivery_id bigint, log_id bigint, received_at timestamp_ntz, body string",
    "admin_pages": """
        fetch_id bigint, page_url string, fetched_at timestamp_ntz, status_code int, html string""",
    "admin_page_history": """
        fetch_id bigint, page_url string, fetched_at timestamp_ntz, status_code int, html string""",
    "asn_networks": "network string, asn bigint, org string",
    "vps_providers": "provider string",
    "job_runs": "run_id bigint, job_name string, as_of timestamp_ntz, window_minutes int",
    "forest_trees": """
        tree_id bigint, model_version string, split_feature array<int>, split_value array<double>,
        left_child array<int>, right_child array<int>,
        n_benign array<bigint>, n_attack array<bigint>""",
    "autoencoder_models": """
        model_version string, ld int, lr double, threshold double,
        feature_min array<double>, feature_max array<double>,
        w1 array<array<double>>, b1 array<double>, w2 array<array<double>>, b2 array<double>,
        w3 array<array<double>>, b3 array<double>, w4 array<array<double>>, b4 array<double>""",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}

# Flat log column -> its place in a log document.
LOG_FIELDS = {
    "client_ip": "client.ip",
    "country": "client.geo.country_iso_code",
    "host_names": "host.name",
    "url_path": "url.path",
    "method": "http.request.method",
    "referrer": "http.request.referrer",
    "user_agent": "user_agent.original",
    "log_type": "waf.log_type",
    "attack_description": "waf.attack_description",
    "status_code": "http.response.status_code",
    "request_bytes": "http.request.bytes",
    "response_bytes": "http.response.bytes",
    "response_timetaken": "waf.response_timetaken",
    "server_time": "waf.server_time",
}

# The flat log columns that hold numbers, with their types.
NUMERIC_LOG_FIELDS = {
    "status_code": "int",
    "request_bytes": "bigint",
    "response_bytes": "bigint",
    "response_timetaken": "bigint",
    "server_time": "bigint",
}
