"""URL and IP-address column expressions, all evaluated in the JVM.

URLs are split the way the fetch guard's parser splits them: leading control
characters and spaces are ignored, tab/CR/LF are removed anywhere, the scheme is
the text before the first ':' when it is a valid scheme name, the authority
follows '//' up to '/', '?' or '#', and the host is the authority after its last
'@', inside brackets when bracketed, else before the first ':', lower-cased.

Addresses are turned into numbers (IPv4) or 32-digit hex strings (IPv6, which
sort in address order) and compared with the blocked ranges by prefix, all with
column functions: no Python runs per row.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocked IPv4 networks (loopback, private, link-local, reserved, documentation,
# benchmarking, "this network"), with the two addresses inside them that are allowed.
BLOCKED_IPV4 = (
    "0.0.0.0/8", "10.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12", "192.0.0.0/24",
    "192.0.2.0/24", "192.168.0.0/16", "198.18.0.0/15", "198.51.100.0/24", "203.0.113.0/24", "240.0.0.0/4",
)
ALLOWED_IPV4 = ("192.0.0.9", "192.0.0.10")

# IPv6: everything outside these networks is blocked ...
GLOBAL_IPV6 = ("2000::/3", "fec0::/10", "ff00::/8")
# ... and inside them, these are blocked ...
BLOCKED_IPV6 = ("2001::/23", "2001:db8::/32", "2002::/16")
# ... except for these.
ALLOWED_IPV6 = ("2001:1::1/128", "2001:1::2/128", "2001:3::/32", "2001:4:112::/48", "2001:20::/28", "2001:30::/28")

IPV4_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{IPV4_OCTET}\.{IPV4_OCTET}\.{IPV4_OCTET}\.{IPV4_OCTET}\z"
SCHEME_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def clean_url(url: Column) -> Column:
    without_breaks = F.regexp_replace(url, r"[\t\r\n]", "")
    return F.regexp_replace(without_breaks, r"^[\x00-\x20]+", "")


def url_scheme(url: Column) -> Column:
    return F.lower(F.regexp_extract(clean_url(url), SCHEME_PATTERN, 1))


# Optional scheme, '//', user info up to the authority's last '@', then a bracketed
# host or the text before the first ':'. The authority ends at '/', '?' or '#'.
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#]*@)?(?:\[([^\]/?#]*)|([^:/?#]*))"


def url_host(url: Column) -> Column:
    """Lower-cased host, '' when the URL has no authority or an empty host."""
    cleaned = clean_url(url)
    bracketed = F.regexp_extract(cleaned, HOST_PATTERN, 1)
    plain = F.regexp_extract(cleaned, HOST_PATTERN, 2)
    return F.lower(F.concat(bracketed, plain))


def ipv4_number(addr: Column) -> Column:
    """The address as a number when it is a dotted-quad IPv4 address, else null."""
    parts = F.split(addr, r"\.")
    value = (parts.getItem(0).cast("long") * 16777216 + parts.getItem(1).cast("long") * 65536
             + parts.getItem(2).cast("long") * 256 + parts.getItem(3).cast("long"))
    return F.when(addr.rlike(IPV4_PATTERN), value)


def _v4(text: str) -> int:
    return int(ipaddress.IPv4Address(text))


def ipv4_blocked(number: Column) -> Column:
    blocked = F.lit(False)
    for cidr in BLOCKED_IPV4:
        net = ipaddress.IPv4Network(cidr)
        blocked = blocked | number.between(int(net.network_address), int(net.broadcast_address))
    allowed = number.isin(*[_v4(a) for a in ALLOWED_IPV4])
    return blocked & ~allowed


def with_ipv6_hex(df: DataFrame, addr_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the 32 hex digits of an IPv6 address in standard text form, else null.

    A non-empty '%zone' suffix is ignored; '::' may stand for one or more zero
    groups; the last group may be a dotted-quad IPv4 address. Written with column
    functions only, so it runs in the JVM on any number of rows. Each step is its
    own projection, so no intermediate expression is copied into its readers.
    """
    addr = F.col(addr_col)
    base = F.when(addr.rlike(r"^[^%]*%[^%]+$"), F.regexp_extract(addr, r"^([^%]*)%", 1)).otherwise(addr)
    staged = df.withColumn("_6_base", base).withColumn(
        "_6_v4", F.regexp_extract(F.col("_6_base"), r":(\d+\.\d+\.\d+\.\d+)$", 1))
    staged = staged.withColumn("_6_v4n", ipv4_number(F.col("_6_v4")))
    v4_groups = F.concat(F.lower(F.hex(F.floor(F.col("_6_v4n") / 65536))), F.lit(":"),
                         F.lower(F.hex(F.pmod(F.col("_6_v4n"), 65536))))
    text = F.when(F.col("_6_v4") == "", F.col("_6_base")).when(F.col("_6_v4n").isNotNull(), F.concat(
        F.regexp_replace(F.col("_6_base"), r"\d+\.\d+\.\d+\.\d+$", ""), v4_groups))
    staged = staged.withColumn("_6_text", text).withColumn("_6_halves", F.split(F.col("_6_text"), "::", -1))

    def groups(part: Column) -> Column:
        return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":", -1))

    halves = F.col("_6_halves")
    compressed = F.size(halves) == 2
    staged = (staged.withColumn("_6_head", groups(halves.getItem(0)))
              .withColumn("_6_tail", F.when(compressed, groups(halves.getItem(1)))
                          .otherwise(F.array().cast("array<string>"))))
    head, tail = F.col("_6_head"), F.col("_6_tail")
    staged = staged.withColumn("_6_n", F.size(head) + F.size(tail))
    n = F.col("_6_n")
    well_formed = (F.col("_6_text").rlike(r"^[0-9A-Fa-f:]+$") & (F.size(halves) <= 2)
                   & F.forall(F.concat(head, tail), lambda g: g.rlike(r"^[0-9A-Fa-f]{1,4}$"))
                   & F.when(compressed, n <= 7).otherwise(n == 8))

    def hexes(arr: Column) -> Column:
        return F.array_join(F.transform(arr, lambda g: F.lpad(F.lower(g), 4, "0")), "")

    full = F.concat(hexes(head), F.repeat(F.lit("0000"), F.lit(8) - n), hexes(tail))
    return (staged.withColumn(out_col, F.when(addr.contains(":") & well_formed, full))
            .drop("_6_base", "_6_v4", "_6_v4n", "_6_text", "_6_halves", "_6_head", "_6_tail", "_6_n"))


def _hex_in(hex32: Column, cidr: str) -> Column:
    """Prefix test of a 32-hex-digit address against an IPv6 network."""
    net = ipaddress.IPv6Network(cidr)
    prefix = f"{int(net.network_address):032x}"
    full, bits = divmod(net.prefixlen, 4)
    cond = F.substring(hex32, 1, full) == F.lit(prefix[:full]) if full else F.lit(True)
    if bits:
        mask = (0xF << (4 - bits)) & 0xF
        digit = F.conv(F.substring(hex32, full + 1, 1), 16, 10).cast("int")
        cond = cond & ((digit.bitwiseAND(F.lit(mask))) == F.lit(int(prefix[full], 16) & mask))
    return cond


def ipv6_blocked(hex32: Column) -> Column:
    in_global = None
    for cidr in GLOBAL_IPV6:
        c = _hex_in(hex32, cidr)
        in_global = c if in_global is None else in_global | c
    special = None
    for cidr in BLOCKED_IPV6:
        c = _hex_in(hex32, cidr)
        special = c if special is None else special | c
    allowed = None
    for cidr in ALLOWED_IPV6:
        c = _hex_in(hex32, cidr)
        allowed = c if allowed is None else allowed | c
    return ~in_global | (special & ~allowed)
