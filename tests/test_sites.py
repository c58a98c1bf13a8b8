import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import (
    NOON,
    minutes_after_noon,
    make_df,
    make_log,
    make_logs_df,
    make_site_page,
    make_site_row_html,
    collect_sorted,
)
from wafsift.operators.admin_markup import extract_active_links
from wafsift.operators.sites import ActiveSites, active_site_links, with_past_activity

SITE_ROW_HTML = make_site_row_html("https://a.test")
EXPECTED_SITES = [("MA", "https://a.test")]
OTHER_BUTTON = (
    """<button class="btn btn-default btn-xs" onclick="showNotice()">MA</button>"""
)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, []),
        (SITE_ROW_HTML + SITE_ROW_HTML, EXPECTED_SITES),
        (f"<!-- {SITE_ROW_HTML} -->", []),
        (f"<script>let row = `{SITE_ROW_HTML}`</script>", []),
        (
            SITE_ROW_HTML.replace("<tr>", "<TR title='a > b <!--'>").replace(
                "button", "BUTTON"
            ),
            EXPECTED_SITES,
        ),
        (SITE_ROW_HTML.replace('class="hidden"', "CLASS=hidden"), EXPECTED_SITES),
        (
            SITE_ROW_HTML.replace('class="hidden"', 'class="small hidden"'),
            EXPECTED_SITES,
        ),
        (SITE_ROW_HTML.replace('class="hidden"', 'class="hidden-xs"'), []),
        (SITE_ROW_HTML.replace('i class="', 'i data-class="'), []),
        (SITE_ROW_HTML.replace("blink", "blink big"), []),
        (SITE_ROW_HTML.replace("btn-default", "btn-danger"), []),
        (
            SITE_ROW_HTML.replace(">1<", ">\n&#49;&nbsp;<").replace(
                ">MA<", "> <b>MA</b>\n<"
            ),
            EXPECTED_SITES,
        ),
        (SITE_ROW_HTML.replace(">1<", ">10<"), []),
        (SITE_ROW_HTML.replace(">MA<", ">ma<"), []),
        (SITE_ROW_HTML.replace("<span", '<span class="hidden">0</span><span'), []),
        (SITE_ROW_HTML.replace("<span", "</i><span"), []),
        (SITE_ROW_HTML.replace("<button", f"{OTHER_BUTTON}<button"), []),
        (
            SITE_ROW_HTML.replace(
                "<button", "<table><tr><td><br></td></tr></table><button"
            ),
            EXPECTED_SITES,
        ),
        (SITE_ROW_HTML.replace("</tr>", "").replace("</td>", ""), EXPECTED_SITES),
        (
            make_site_row_html("off").replace(" blink", "").replace("</tr>", "")
            + SITE_ROW_HTML,
            EXPECTED_SITES,
        ),
        (SITE_ROW_HTML.replace("')", ""), EXPECTED_SITES),
        (make_site_row_html("x?a=1&amp;b=2"), [("MA", "x?a=1&b=2")]),
        (make_site_row_html(""), [("MA", "")]),
    ],
)
def test_extracts_active_links_from_html(html, expected):
    assert extract_active_links(html) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                "<tr>",
                "</tr>",
                "<table>",
                "</td>",
                "<i",
                ">",
                "<![",
                "&",
                '"',
                SITE_ROW_HTML,
            ]
        )
    )
)
def test_parser_tolerates_malformed_html(fragments):
    assert extract_active_links("".join(fragments)) in ([], EXPECTED_SITES)


def test_domain_extraction_depends_on_site_kind(spark):
    expected = [
        ("CRM", "http://c.test//console", "c.test"),
        ("CRM", "https://C.test/console/", "C.test/console/"),
        ("MA", "http://a.test/console", "http://a.test/console"),
        ("MA", "https://a.test/?to=https://b", "a.test/?to=b"),
    ]
    html = "".join(make_site_row_html(link, kind) for kind, link, _ in expected)
    pages = [
        (1, "p", NOON, 200, html),
        make_site_page(2, "x", status=503),
        make_site_page(3, "y", status=None),
    ]
    pages.append((4, "p", NOON, 200, None))
    assert (
        collect_sorted(active_site_links(make_df(spark, pages, "admin_pages")))
        == expected
    )


def test_multiple_links_to_same_domain_do_not_duplicate_logs(spark, either_plan):
    html = (
        SITE_ROW_HTML
        + make_site_row_html("a.test")
        + make_site_row_html("https://crm.test", "CRM")
    )
    sites = ActiveSites(make_df(spark, [(1, "p", NOON, 200, html)], "admin_pages"))
    hosts = [["a.test"], ["A.test"], ["crm.test"], [], None]
    logs_df = make_logs_df(
        spark, [make_log(n, host_names=names) for n, names in enumerate(hosts)]
    )
    assert collect_sorted(sites.keep(logs_df), "log_id") == [(0,)]
    assert collect_sorted(sites.with_link_counts(logs_df), "log_id", "n_links") == [
        (0, 2)
    ]


def test_point_in_time_activity_matches_fetch_history_replay(spark, either_plan):
    rng = random.Random(4)
    fetches = [
        (
            n,
            rng.choice("pq"),
            minutes_after_noon(rng.randrange(120)),
            rng.choice([200] * 4 + [503]),
            rng.sample("abc", rng.randrange(3)),
        )
        for n in range(600)
    ]
    page_history = [
        make_site_page(n, *sites, url=url, fetched_at=t, status=s)
        for n, url, t, s, sites in fetches
    ]
    log_rows = [
        (
            n,
            minutes_after_noon(rng.randrange(-10, 300) / 2),
            rng.choice([*"abcd", None]),
        )
        for n in range(500)
    ]

    def was_active(ts, host):
        prior_fetches = sorted(
            (t, n, url, sites)
            for n, url, t, s, sites in fetches
            if s == 200 and t <= ts
        )
        return any(
            host in sites
            for sites in {url: sites for _, _, url, sites in prior_fetches}.values()
        )

    logs_df = make_df(
        spark, log_rows, "log_id bigint, ts timestamp_ntz, host_name string"
    )
    actual_df = with_past_activity(
        logs_df, make_df(spark, page_history, "admin_page_history")
    )
    assert collect_sorted(actual_df, "log_id", "was_active") == [
        (n, was_active(ts, h)) for n, ts, h in log_rows
    ]
