import ipaddress
import random

from tests.builders import make_df, collect_sorted
from wafsift.functions.addresses import with_hex_address
from wafsift.operators import networks
from wafsift.operators.networks import HostingIndex, NetworkIndex, with_provider

EDGE_CASE_ADDRESSES = [
    *(
        None,
        "",
        "unknown",
        " 1.2.3.4",
        "1.2.3.4 ",
        "1.2.3.4\n",
        "1.2.3.4:80",
        "01.2.3.4",
        "1.2.3",
    ),
    *(
        "1.2.3.256",
        "1.2.3.4.5",
        "0.0.0.0",
        "255.255.255.255",
        "١.2.3.4",
        "+1.2.3.4",
        "1..3.4",
    ),
    *(
        "::",
        ":::",
        ":",
        "::1",
        "1::",
        "1::2::3",
        "fe80::1%eth0",
        "[::1]",
        "::ffff:1.2.3.4",
        "ABCD",
    ),
    *(
        "::1.2.3.04",
        "1.2.3.4::",
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
        "1:2:3:4::5:6:7:8",
        "12345::",
    ),
    *(
        "1:2:3:4:5:6:1.2.3.4",
        "1:2:3:4:5:6:7:1.2.3.4",
        ":1.2.3.4",
        "1:2:3:4:5:6:7",
        "0000:00:0::0",
    ),
]


def try_parse_ip(text):
    try:
        return None if "%" in text else ipaddress.ip_address(text)
    except (TypeError, ValueError):
        return None


def test_address_parsing_matches_stdlib(spark):
    rng = random.Random(2)
    segments = ["0", "1", "aB", "00f", "0000", "ffff", "", "10.0.0.1"]
    texts = EDGE_CASE_ADDRESSES + [
        ":".join(rng.choices(segments, k=rng.randint(1, 9))) for _ in range(5000)
    ]
    df = make_df(spark, [(text,) for text in texts], "text string").repartition(2)
    for text, actual in with_hex_address(df, "text", "hex").collect():
        address = try_parse_ip(text)
        assert actual == (
            address and f"{address.version}{address.packed.hex().upper()}"
        ), text


def test_longest_prefix_match_agrees_with_brute_force(spark, either_plan):
    rng = random.Random(3)

    def random_ip_near(base):
        return type(base)(
            int(base) ^ rng.getrandbits(rng.randint(1, base.max_prefixlen))
        )

    bases = [ipaddress.ip_address("10.20.30.40"), ipaddress.ip_address("a14:1e28::77")]
    prefix_lengths = {
        4: [0, 1, 7, 8, 13, 24, 30, 31, 32],
        6: [3, 32, 35, 64, 66, 112, 127, 128],
    }
    valid_cidrs = {
        f"{random_ip_near(b)}/{rng.choice(prefix_lengths[b.version])}"
        for b in bases
        for _ in range(60)
    }
    invalid_cidrs = {
        "10.20.30.40",
        "10.20.30.40/33",
        "10.20.30.40/",
        "::/129",
        "x/8",
        "10.0.0.0/8/8",
        "/0",
    }
    networks_df = make_df(
        spark, [(cidr, 1, None) for cidr in valid_cidrs | invalid_cidrs], "asn_networks"
    )
    client_ips = [str(random_ip_near(base)) for base in bases for _ in range(150)]
    client_ips += [
        random_ip_near(bases[1]).exploded.upper(),
        *EDGE_CASE_ADDRESSES,
        *[str(bases[0])] * 300,
    ]

    def find_longest_prefix(text):
        parsed = [
            (ipaddress.ip_network(cidr, strict=False), cidr) for cidr in valid_cidrs
        ]
        matches = [
            (-net.prefixlen, cidr)
            for net, cidr in parsed
            if try_parse_ip(text) and try_parse_ip(text) in net
        ]
        return min(matches)[1] if matches else None

    clients_df = make_df(spark, [(text,) for text in client_ips], "client_ip string")
    actual = NetworkIndex(networks_df).attach(clients_df).collect()
    assert len(actual) == len(client_ips)
    assert {(row.client_ip, row.network) for row in actual} == {
        (ip, find_longest_prefix(ip)) for ip in set(client_ips)
    }


def test_empty_network_index_matches_nothing(spark):
    clients_df = make_df(spark, [("1.2.3.4",)], "client_ip string")
    actual_df = NetworkIndex(make_df(spark, [], "asn_networks")).attach(clients_df)
    assert collect_sorted(actual_df) == [("1.2.3.4", None, None, None)]


def test_more_specific_network_with_different_owner_is_not_vps(spark):
    network_rows = [
        ("10.0.0.0/8", 1, "KÖHL Hosting"),
        ("10.1.0.0/16", 2, "Bakery"),
        ("10.2.0.0/16", 3, None),
    ]
    index = HostingIndex(
        make_df(spark, network_rows, "asn_networks"),
        make_df(spark, [("Köhl",)], "vps_providers"),
    )
    clients_df = make_df(
        spark,
        [("10.0.0.1",), ("10.1.0.1",), ("10.2.0.1",), (None,)],
        "client_ip string",
    )
    assert collect_sorted(
        index.attach(clients_df), "client_ip", "is_vps", "vps_provider"
    ) == [
        (None, False, None),
        ("10.0.0.1", True, "KÖHL Hosting"),
        ("10.1.0.1", False, None),
        ("10.2.0.1", False, None),
    ]


def test_provider_join_fallback_matches_inline_lookup(spark, monkeypatch):
    owners = [
        None,
        "",
        "Acme Inc.",
        "ACME INCx",
        "xxzyxx",
        "Zy & acme inc.",
        "a.b",
        "aXb",
        "it's",
    ]
    networks_df = make_df(
        spark, [(f"n{i}", i, org) for i, org in enumerate(owners)], "asn_networks"
    )
    providers_df = make_df(
        spark, [("acme inc.",), ("ZY",), ("a.b",), ("it's",)], "vps_providers"
    )
    expected = list(
        enumerate([None, None, "acme inc.", None, "ZY", "ZY", "a.b", None, "it's"])
    )
    assert (
        collect_sorted(with_provider(networks_df, providers_df), "asn", "provider")
        == expected
    )
    monkeypatch.setattr(networks, "MOST_INLINE_PROVIDERS", 2)
    assert (
        collect_sorted(with_provider(networks_df, providers_df), "asn", "provider")
        == expected
    )
