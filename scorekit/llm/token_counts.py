"""Tokens of every document, counted once per distinct word.

A tokenizer that drops white space never makes a token across it, so a text has as many
tokens as its words have together. The words of all texts are collected with their
frequencies, each distinct word is encoded once, and the counts are joined back to the
words of every document. No token ids are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.tables import materialise
from scorekit.llm.words import hash_spans, slices, split_words, text_bytes

#: The most frequent words, whose counts every task holds: 6 MB of hashes and counts.
FREQUENT_WORDS = 1 << 19
_ENCODED_AT_ONCE = 1000


def load_tokenizer(tokenizer_json: str):
    """A tokenizer from the text of its JSON file, without truncation and padding."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer) -> bool:
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids
    return ids("one two") == ids("one") + ids("two") == ids(" one\n\ttwo ")


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"), fold_case=False)
            _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
            text = words.data.tobytes()
            found = [text[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(times)], ["word", "n"])


def _pieces(tokenizer_json):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark's tasks fill the cores
        tokenizer = load_tokenizer(tokenizer_json.value)
        for batch in batches:
            data, at = text_bytes(batch.column("word"))
            pieces: list[int] = []
            for start in range(0, batch.num_rows, _ENCODED_AT_ONCE):
                words = batch.column("word").slice(start, _ENCODED_AT_ONCE).to_pylist()
                pieces += [len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([
                pa.array(hash_spans(data, at[:-1], at[1:], fold_case=False).view(np.int64)), batch.column("n"),
                pa.array(pieces, pa.int64())], ["word", "n", "pieces"])
    return run


def _frequencies(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = frequent.value
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), fold_case=False)
                text_of = np.repeat(np.arange(words.texts), np.diff(words.first))
                hashes = words.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                total = np.bincount(text_of[hit], pieces[at[hit]], words.texts).astype(np.int64)
                rare, owner = hashes[~hit], text_of[~hit]
                order = np.lexsort((rare, owner))
                rare, owner = rare[order], owner[order]
                edge = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1])])) \
                    if len(rare) else np.zeros(0, np.int64)
                ends = np.searchsorted(owner[edge], np.arange(words.texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(np.diff(words.text_at)), pa.array(total),
                    pa.ListArray.from_arrays(ends, rare[edge]),
                    pa.ListArray.from_arrays(ends, np.diff(np.append(edge, len(rare))).astype(np.int64)),
                ], ["id", "n_bytes", "frequent_tokens", "words", "times"])
    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 2048, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer_path`` names a JSON file of the tokenizers library on the driver; it must
    drop white space. Special strings inside a text are encoded as the file says by default,
    and no begin, end or padding tokens are added. Null texts count as empty. Repeated rows
    and rows without an id are counted like any other.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    if not drops_white_space(load_tokenizer(tokenizer_json)):
        raise ValueError(f"{tokenizer_path} makes tokens of white space, so words can't be counted one by one")
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    vocabulary = materialise(
        texts.select("text").mapInArrow(_distinct_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
        .mapInArrow(_pieces(context.broadcast(tokenizer_json)), "word long, n long, pieces long"), "vocabulary")
    top = vocabulary.orderBy(F.desc("n"), "word").limit(frequent_words).select("word", "pieces").toArrow()
    known, pieces = top.column("word").to_numpy(), top.column("pieces").to_numpy()
    order = np.argsort(known)
    counted = materialise(
        texts.mapInArrow(_frequencies(context.broadcast((known[order], pieces[order]))),
                         f"id {id_type}, n_bytes long, frequent_tokens long, words array<long>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "frequencies")
    rare = (
        counted.select("row", F.explode(F.arrays_zip("words", "times")).alias("one"))
        .select("row", F.col("one.words").alias("word"), F.col("one.times").alias("times"))
        .join(vocabulary.select("word", "pieces"), "word")
        .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("frequent_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return (
        counted.select("row", "id", "n_bytes", "frequent_tokens").join(rare, "row", "left")
        .select(F.col("id").alias(id_column), "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
    )
