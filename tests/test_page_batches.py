"""Reading many pages takes little memory at once."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from scorekit.functions.html import page_title_and_text


def test_pages_of_a_batch_are_extracted_few_at_a_time():
    page = "<title>One</title><p>" + "word " * 4000
    batch = pa.array([page, None, ""] * 1000)
    tracemalloc.start()
    found = page_title_and_text.func(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < batch.nbytes / 4
    assert len(found) == len(batch)
    assert found[2997:].to_pylist() == [
        {"title": "One", "text": ("word " * 4000).strip()}, {"title": None, "text": None}, {"title": None, "text": ""}]
    assert page_title_and_text.func(batch[:0]).type == found.type
