-- The active links of each successful download, current or archived. Patterns stand in for an HTML
-- parser here, so tables must not be nested and only the common entities are decoded.
WITH downloads AS (
    SELECT false AS archived, * FROM admin_pages UNION ALL SELECT true, * FROM admin_page_history
), split AS (
    SELECT *, regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<tr[\s>].*?</tr>') AS table_rows
    FROM downloads WHERE status_code = 200
), site_rows AS (
    SELECT archived, fetch_id, page_url, fetched_at,
           generate_subscripts(table_rows, 1) AS row_no, unnest(table_rows) AS markup
    FROM split
), active AS (
    SELECT *, regexp_extract_all(markup, '(?is)<button\s.*?</button>') AS buttons
    FROM site_rows
    WHERE regexp_full_match(regexp_extract(
        regexp_extract(markup, '(?is)<i\s[^>]*class=["''](?-i:fa fa-circle blink)["''].*?</i>'),
        '(?is)<span\s[^>]*class=["'']?(?-i:hidden)\b[^>]*>(.*?)</span>', 1), '\s*1\s*')
), labelled AS (
    SELECT *,
        regexp_extract(button, '>\s*(MA|CRM)\s*<', 1) AS kind,
        replace(replace(regexp_extract(button, '(?i)onclick=("[^"]*"|''[^'']*'')', 1)[2:-2],
                        '&#39;', ''''), '&amp;', '&') AS onclick
    FROM (SELECT *, generate_subscripts(buttons, 1) AS button_no, unnest(buttons) AS button FROM active)
    WHERE kind <> '' AND regexp_matches(button, '(?i:class)=["'']btn btn-default btn-xs["'']')
    QUALIFY row_number() OVER (PARTITION BY archived, fetch_id, row_no, kind ORDER BY button_no) = 1
)
SELECT DISTINCT
    archived, fetch_id, page_url, fetched_at, kind,
    regexp_extract(onclick, '(?s)window\.open\(''(.*?)(''\)|$)', 1) AS link,
    if(kind = 'MA', replace(link, 'https://', ''),
       regexp_replace(regexp_replace(link, 'https?://', '', 'g'), '/+console$', '')) AS domain
FROM labelled WHERE contains(onclick, 'window.open(''')
