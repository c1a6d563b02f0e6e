"""Lines that a site repeats on its pages."""

from __future__ import annotations

import random
from collections import Counter

from scorekit.operators.site_text import without_site_repeats


def _plain(pages: list[tuple], min_pages: int, min_share: float) -> dict:
    by_host: dict = {}
    for url, text in pages:
        lines = [line.strip() for line in (text or "").split("\n")]
        by_host.setdefault(url.split("/")[2].lower(), {})[url] = [line for line in lines if line]
    out = {}
    for host, texts in by_host.items():
        held = Counter(line for lines in texts.values() for line in set(lines))
        wide = {line for line, n in held.items() if n >= min_pages and n >= min_share * len(texts)}
        for url, lines in texts.items():
            own = [line for line in lines if line not in wide]
            out[url] = (host, len(texts), "\n".join(own), len(lines) - len(own))
    return out


def test_matches_a_plain_count(spark):
    rng = random.Random(6)
    menu = ["Home", "Contact", "home", " Sign in ", "© Example"]
    pages = []
    for host, n in (("one.example", 1), ("two.example", 2), ("Three.example", 3), ("big.example", 60)):
        for k in range(n):
            lines = [line for line in menu if rng.random() < 0.6] + [f"Article {k}", " ", "Shared story"[:rng.randint(6, 12)], "Twice", "Twice"]
            pages.append((f"https://{host}/{k}", rng.choice(["\n", " \n\t"]).join(lines)))
    pages += [("https://big.example/none", None), ("https://big.example/empty", "")]
    df = spark.createDataFrame(pages, "url string, text string").repartition(7)
    for setting in ((3, 0.5), (2, 0.1), (1, 1.0)):
        got = {r.url: tuple(r)[1:] for r in without_site_repeats(df, *setting).collect()}
        assert got == _plain(pages, *setting)


def test_greeting_goes_and_articles_stay(spark):
    pages = [(f"https://news.example/{k}", f"Welcome to News\nStory {k}\nAll rights reserved") for k in range(5)]
    rows = without_site_repeats(spark.createDataFrame(pages, "url string, text string")).collect()
    assert {r.text for r in rows} == {f"Story {k}" for k in range(5)} and {r.removed for r in rows} == {2}
    assert without_site_repeats(spark.createDataFrame([], "url string, text string")).count() == 0
