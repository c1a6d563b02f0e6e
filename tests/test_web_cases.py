"""URL policy, page and search operators on small hand-built tables."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from scorekit.functions.html import page_content
from scorekit.operators.web import classify_addresses, page_records, url_decisions

# Host, its stored answers and whether a URL on it may be fetched. All names are made up.
HOSTS = [
    ("open.test", ["9.9.9.9", "2a00:1450::1"], None),
    ("office.test", ["172.16.4.4"], "private"),
    ("twofaced.test", ["9.9.9.9", "fd00::12"], "private"),
    ("garbled.test", ["12.0.0"], None),
    ("silent.test", [], "unresolved"),
]
# URLs whose outcome doesn't depend on stored answers: text, reason and host.
OTHER_URLS = [
    ("gopher://open.test/1", "scheme", None), ("tel:+4930", "scheme", None), ("https:///path", "no host", None),
    ("http://169.254.9.9/latest", "private", "169.254.9.9"), ("https://me@[fe80::7]:8443/", "private", "fe80::7"),
    ("\t HTTPS://OPEN.test:99/x y?z", None, "open.test"),
]


def _decide(spark, allow_private=False):
    urls = [f"https://{host}/index" for host, _, _ in HOSTS] + [url for url, _, _ in OTHER_URLS]
    answers = [(host.upper() if k % 2 else host, addr) for k, (host, addrs, _) in enumerate(HOSTS) for addr in addrs]
    decisions = url_decisions(spark.createDataFrame(list(enumerate(urls)), "request_id long, url string"),
                              spark.createDataFrame(answers, "host string, addr string"), allow_private)
    return {r["url"]: r for r in decisions.collect()}


def test_url_decisions(spark):
    decided = _decide(spark)
    for host, _, reason in HOSTS:
        row = decided[f"https://{host}/index"]
        assert (row["host"], row["reason"], row["allowed"]) == (host, reason, reason is None)
    for url, reason, host in OTHER_URLS:
        assert decided[url]["reason"] == reason
        if reason not in ("scheme", "no host"):
            assert decided[url]["host"] == host


def test_allow_private_waives_only_blocked_addresses(spark):
    strict, relaxed = _decide(spark), _decide(spark, allow_private=True)
    for url, row in strict.items():
        assert relaxed[url]["reason"] == (None if row["reason"] == "private" else row["reason"])


@pytest.mark.parametrize("addr,family,blocked", [
    ("10.1.2.3", 4, True), ("192.0.0.9", 4, False), ("192.0.0.8", 4, True), ("100.64.0.1", 4, False),
    ("8.8.8.8", 4, False), ("240.0.0.1", 4, True), ("999.1.2.3", None, None), ("10.0.0", None, None),
    ("01.2.3.4", None, None), ("", None, None), ("::1", 6, True), ("fe80::1%eth0", 6, True),
    ("2001:db8::1", 6, True), ("2001:1::1", 6, False), ("2001:20::5", 6, False), ("2a00:1450::1", 6, False),
    ("ff02::1", 6, False), ("fec0::1", 6, False), ("::ffff:10.0.0.1", 6, True), ("1::2::3", None, None),
])
def test_classify_addresses(spark, addr, family, blocked):
    df = spark.createDataFrame([(addr,)], "addr string")
    r = classify_addresses(df).collect()[0]
    assert (r["family"], r["blocked"]) == (family, blocked)


def _responses(spark, rows):
    schema = ("response_id long, url string, status int, fetched_at timestamp, stored_at timestamp, "
              "body binary")
    t = datetime(2026, 1, 5)
    return spark.createDataFrame([(i, u, s, t, t, b) for i, (u, s, b) in enumerate(rows)], schema)


def test_page_records(spark):
    """Bodies around a limit of 64 bytes, a rejected status and a body cut inside a character."""
    limit = 64
    bodies = {
        "under": (200, b"." * 63), "at": (206, b"." * 64), "over": (200, b"." * 65), "cut": (200, b"." * 63 + "ß".encode()),
        "none": (204, None), "gone": (410, b"<p>gone</p>"), "unknown": (None, b"<p>?</p>"),
        "page": (200, b"<title>Ferry</title><p>Leaves at nine<nav>Map</nav>"),
    }
    responses = _responses(spark, [(f"http://port.test/{name}", *rest) for name, rest in bodies.items()])
    answers = spark.createDataFrame([("port.test", "9.9.9.9")], "host string, addr string")
    got = {r["url"].rpartition("/")[2]: r for r in page_records(responses, answers, max_bytes=limit).collect()}
    assert {k: (r["bytes_read"], r["truncated"]) for k, r in got.items() if r["allowed"]} == {
        "under": (63, False), "at": (64, True), "over": (64, True), "cut": (64, True), "none": (0, False), "page": (51, False)}
    assert {k: r["reason"] for k, r in got.items() if not r["allowed"]} == {"gone": "status", "unknown": "status"}
    assert (got["page"]["title"], got["page"]["text"]) == ("Ferry", "Leaves at nine")
    assert got["cut"]["text"] == "." * 63 + "\ufffd"
    assert (got["none"]["title"], got["none"]["text"]) == ("http://port.test/none", "")


def _random_ipv6_texts(n: int, seed: int) -> list[str]:
    import ipaddress
    import random
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        value = rng.getrandbits(128) & rng.choice([(1 << 128) - 1, (1 << 64) - 1, 0xFFFF_FFFF_0000_FFFF << 64])
        addr = ipaddress.IPv6Address(value)
        text = rng.choice([addr.compressed, addr.exploded, addr.compressed.upper()])
        if rng.random() < 0.2:
            text = text.replace(":", ":::", 1)  # malformed on purpose
        if rng.random() < 0.1:
            text = "::ffff:" + ".".join(str(rng.randint(0, 255)) for _ in range(4))
        out.append(text)
    return out + ["::", "::1", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8:9", ":1:2:3:4:5:6:7", "12345::1", "::ffff:1.2.3"]


def test_ipv6_parse_matches_python(spark):
    import ipaddress
    from pyspark.sql import functions as F
    from scorekit.functions.net import with_ipv6_hex
    texts = _random_ipv6_texts(400, 7)
    got = {r[0]: r[1] for r in with_ipv6_hex(spark.createDataFrame([(t,) for t in texts], "a string"), "a", "h")
           .select("a", "h").collect()}
    for t in texts:
        try:
            want = f"{int(ipaddress.IPv6Address(t)):032x}"
        except ValueError:
            want = None
        assert got[t] == want, t


def test_utf8_repair_matches_python(spark):
    import random
    from pyspark.sql import functions as F
    from scorekit.operators.web import decode_utf8
    rng = random.Random(11)
    cases = [bytes([0xC3]), bytes([0xE2, 0x82]), bytes([0xED, 0xA0, 0x80]), bytes([0xC0, 0xAF]),
             bytes([0xF4, 0x90, 0x80, 0x80]), "aé".encode()[:2], b""]
    for _ in range(200):
        cases.append(bytes(rng.choice([rng.randint(0, 255), rng.randint(0x80, 0xBF), rng.randint(0xC2, 0xF4), 0x41])
                           for _ in range(rng.randint(1, 12))))
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, b binary")
    for r in df.select("i", decode_utf8(F.col("b")).alias("s")).collect():
        assert r["s"] == cases[r["i"]].decode("utf-8", "replace")


def test_title_without_end_tag_leaves_the_page_readable():
    assert page_content("<head><title>Foo</head><h1>Bar</h1><p>Text") == ("Bar", "Bar\nText")
    assert page_content("<title>Foo</title><title>Two<p>Text")[0] == "Foo"
