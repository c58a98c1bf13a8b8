"""Enrich client IP addresses with their network owner and hosting provider."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.functions.addresses import with_hex_address
from wafsift.operators.lookup import Lookup

# Up to this many provider names are inlined in the query plan; longer lists use a join.
MOST_INLINE_PROVIDERS = 200
_STEM_LENGTH = 4


def with_provider(networks: DataFrame, providers: DataFrame) -> DataFrame:
    """Add `provider` by case-insensitive substring match on `org`, or null if none matches.

    If several providers match, the lexicographically smallest name is used.
    """
    names = [
        name for (name,) in providers.select("provider").take(MOST_INLINE_PROVIDERS + 1)
    ]
    if len(names) > MOST_INLINE_PROVIDERS:
        return Lookup(_providers_by_stem(networks, providers)).join(
            networks, ["org"], "left"
        )
    matches = [
        F.when(F.contains("_owner", F.lower(F.lit(name))), F.lit(name))
        for name in sorted(names)
    ]
    provider = F.coalesce(*matches, F.lit(None).cast("string"))
    normalized = networks.withColumn("_owner", F.lower("org"))
    return normalized.withColumn("provider", provider).drop("_owner")


def _providers_by_stem(networks: DataFrame, providers: DataFrame) -> DataFrame:
    """Match each `org` to a provider, using the provider name's prefix as a blocking key."""
    ngrams_sql = f"""
        array_distinct(flatten(transform(sequence(0, length(lower(org))), at ->
            transform(sequence(0, {_STEM_LENGTH}), size -> substr(lower(org), at + 1, size)))))"""
    owners = (
        networks.select("org")
        .distinct()
        .withColumn("stem", F.explode(F.expr(ngrams_sql)))
    )
    prefixes = providers.selectExpr(
        "provider", f"left(lower(provider), {_STEM_LENGTH}) AS stem"
    )
    return (
        Lookup(prefixes)
        .join(
            owners, ["stem"], condition=F.expr("contains(lower(org), lower(provider))")
        )
        .groupBy("org")
        .agg(F.min("provider").alias("provider"))
    )


def _owners_by_prefix(networks: DataFrame) -> DataFrame:
    """Return one row per covered hex `_prefix`, with its most specific `_network`.

    A prefix that ends partway through a hex digit is expanded to the two, four or eight possible
    values of that digit. Malformed networks are dropped.
    """
    parsed = networks.selectExpr(
        "struct(*) AS _network",
        "substring_index(network, '/', 1) AS base",
        r"try_cast(regexp_extract(network, r'^[^/]+/([0-9]+)\z') AS int) AS bits",
    )
    hex_networks = with_hex_address(parsed, "base", "address").selectExpr(
        "*",
        "int((bits + 3L) div 4) AS digits",
        "if(bits <= 4 * (length(address) - 1), shiftleft(1, pmod(-bits, 4)), NULL) AS choices",
    )
    min_nibble = (
        "int(conv(substr(address, digits + 1, 1), 16, 10)) div choices * choices"
    )
    return (
        hex_networks.selectExpr("*", "explode(sequence(0, choices - 1)) AS choice")
        .groupBy(
            F.expr(f"left(address, digits) || hex({min_nibble} + choice) AS _prefix")
        )
        .agg(F.expr("min_by(_network, struct(-bits, _network.network)) AS _network"))
    )


class NetworkIndex:
    """Longest-prefix matching of IPv4 and IPv6 addresses against a table of CIDR networks.

    If the table can be broadcast, each row probes it once for every prefix length in use, longest
    first. This needs no shuffle, so it is unaffected by address skew and also works on streaming
    DataFrames. A larger table is joined with the distinct addresses instead.
    """

    def __init__(self, networks: DataFrame):
        self._columns = networks.columns
        self._owners = Lookup(
            _owners_by_prefix(networks),
            **{
                family: F.collect_set(
                    F.expr(f"if(_prefix LIKE '{family}%', length(_prefix), NULL)")
                )
                for family in "46"
            },
        )
        prefix_lengths = (
            sorted(self._owners.measures[family], reverse=True) for family in "46"
        )
        self._probes = [
            f"left(_address, if(_address LIKE '4%', {v4}, {v6}))"
            for v4, v6 in zip_longest(*prefix_lengths, fillvalue="NULL")
        ] or ["_address"]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the columns of the most specific network containing `client_ip`, or nulls."""
        if self._owners.is_small or df.isStreaming:
            matched = self._probe(df)
        else:
            matched = Lookup(self._match_distinct(df)).join(df, ["client_ip"], "left")
        return matched.select(
            *df.columns, *(f"_match.{name}" for name in self._columns)
        )

    def _probe(self, df: DataFrame) -> DataFrame:
        df = with_hex_address(df, "client_ip", "_address").selectExpr(
            "*", f"{self._probes[0]} AS _prefix", "NULL AS _match"
        )
        for next_probe in [*self._probes[1:], "NULL"]:
            df = self._owners.join(df, ["_prefix"], "left").selectExpr(
                "* EXCEPT (_prefix, _match, _network)",
                f"if(_match IS NULL AND _network IS NULL, {next_probe}, NULL) AS _prefix",
                "coalesce(_match, _network) AS _match",
            )
        return df

    def _match_distinct(self, df: DataFrame) -> DataFrame:
        addresses = with_hex_address(
            df.select("client_ip").distinct(), "client_ip", "_address"
        )
        prefixes = addresses.selectExpr(
            "client_ip", f"explode(array({', '.join(self._probes)})) AS _prefix"
        )
        return (
            self._owners.join(prefixes, ["_prefix"])
            .groupBy("client_ip")
            .agg(F.max_by("_network", F.length("_prefix")).alias("_match"))
        )


class HostingIndex(NetworkIndex):
    """A `NetworkIndex` that also flags networks owned by hosting providers."""

    def __init__(self, networks: DataFrame, providers: DataFrame):
        super().__init__(with_provider(networks, providers))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the network's columns, `provider`, `is_vps` and, if hosted, `vps_provider`.

        `vps_provider` is the `org` value from the network table. An address inside a provider's
        network is not attributed to it if a more specific network with another owner also matches.
        """
        return (
            super()
            .attach(df)
            .selectExpr(
                "*",
                "provider IS NOT NULL AS is_vps",
                "if(provider IS NULL, NULL, org) AS vps_provider",
            )
        )
