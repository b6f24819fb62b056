"""Removal of benchmark passages from training documents.

Word windows of all benchmark items form a hash set that every task holds.  The
windows of each document are looked up in it and hits are verified against the
item's own words; documents that repeat an item, or only the repeated
stretches, can then be removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.tables import documents, map_rows, save, text_bytes
from kasa.llm.words import ALPHANUMERIC, word_hashes, word_spans, window_hashes
from kasa.sources.tables import read_table

WINDOW = 10
#: Items are taken in blocks of at most this many bytes (a longer item alone), which
#: bounds what is broadcast.  Each block is one pass over the documents.
BLOCK_BYTES = 8_000_000
_BITS = 22


def split(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word: letters, digits and everything outside
    ASCII, whatever the case of A-Z."""
    starts, ends = word_spans(text, ALPHANUMERIC)
    return starts, ends, word_hashes(text, starts, ends, lower=True)


def _joined(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join([text[a:b].lower() for a, b in zip(starts.tolist(), ends.tolist())])


def index_windows(items: list[tuple[str | None, bytes]]) -> tuple:
    """Tables of one block of items: ids, texts as joined words, and for each
    window length the windows' hashes with their place in those texts."""
    texts, found = [], {}
    for k, (_, text) in enumerate(items):
        starts, ends, hashes = split(text)
        texts.append(_joined(text, starts, ends))
        if n := min(WINDOW, len(hashes)):
            last = np.cumsum(ends - starts + 1) - 1
            first = last - (ends - starts)
            windows = window_hashes(hashes, n)
            rows = np.empty(len(windows), [("hash", "u8"), ("item", "i4"), ("start", "i4"), ("end", "i4")])
            rows["hash"], rows["item"] = windows, k
            rows["start"], rows["end"] = first[:len(windows)], last[n - 1:]
            found.setdefault(n, []).append(rows)
    known = {n: np.sort(np.concatenate(rows), order="hash") for n, rows in found.items()}
    return [name for name, _ in items], texts, known


def finder(names: list[str | None], texts: list[bytes], known: dict[int, np.ndarray]):
    """A function from a text to its number of words, the stretches of words
    inside a known window, and the ids of the items found."""
    seen = {}
    for n, rows in known.items():
        seen[n] = np.zeros(1 << _BITS, bool)
        seen[n][rows["hash"] >> np.uint64(64 - _BITS)] = True

    def find(text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        starts, ends, hashes = split(text)
        hit, items = np.zeros(len(starts), bool), set()
        for n, rows in known.items():
            windows = window_hashes(hashes, n)
            maybe = np.flatnonzero(seen[n][windows >> np.uint64(64 - _BITS)])
            first = np.searchsorted(rows["hash"], windows[maybe], side="left")
            last = np.searchsorted(rows["hash"], windows[maybe], side="right")
            for k, a, b in zip(maybe.tolist(), first.tolist(), last.tolist()):
                here = _joined(text, starts[k:k + n], ends[k:k + n]) if a < b else b""
                for row in rows[a:b]:
                    if texts[row["item"]][row["start"]:row["end"]] == here:
                        hit[k:k + n] = True
                        items.add(names[row["item"]])
        inside = np.flatnonzero(np.diff(hit, prepend=False, append=False))
        return len(starts), list(zip(inside[::2].tolist(), inside[1::2].tolist())), items - {None}
    return find


def _blocks(benchmark: DataFrame):
    """Items in blocks of bounded size; at least one, possibly empty."""
    block, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        data = (text or "").encode()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((name, data))
        size += len(data)
    yield block


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(items, keep_text: bool):
    find = finder(*items.value)

    def run(batch):
        texts = text_bytes(batch["_text"])
        out = {"_row": batch["_row"], "n_words": [], "spans": [], "items": []}
        if keep_text:
            out["_text"] = batch["_text"]
        for text, spans, names in zip(texts, batch["spans"].to_pylist(), batch["items"].to_pylist()):
            n, more, found = find(text or b"")
            out["n_words"].append(n)
            out["spans"].append([{"start": a, "end": b} for a, b in
                                 _merged(more + [(s["start"], s["end"]) for s in spans])])
            out["items"].append(sorted(found.union(names)))
        return out
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Where each document repeats a benchmark item.

    Returns the columns ``keep`` of ``docs`` as a struct ``_row`` (so that they
    clash with nothing), ``n_words``, ``spans`` (merged stretches of words that
    lie in an item's window, end exclusive) and ``items`` (distinct ids as
    text, sorted).  An item with fewer words than a window is one window; a
    null or empty text has no words.  An item without an id marks words but
    is not named.
    """
    columns = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    state = docs.select(F.struct(*keep).alias("_row"), F.col("text").alias("_text"),
                        F.expr("CAST(array() AS array<struct<start:bigint,end:bigint>>)").alias("spans"),
                        F.expr("CAST(array() AS array<string>)").alias("items"))
    row = f"_row {state.schema['_row'].dataType.simpleString()}, "
    blocks, block = _blocks(benchmark), None
    for following in blocks:
        if block is not None:
            state = save(_pass(state, block, row + columns + ", _text string", True), "passages")
        block = following
    return _pass(state, block, row + columns, False)


def _pass(state: DataFrame, block, schema: str, keep_text: bool) -> DataFrame:
    items = state.sparkSession.sparkContext.broadcast(index_windows(block))
    return map_rows(state, schema, partial(_scan, items, keep_text))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a window of a benchmark item."""
    return find_passages(docs, benchmark, docs.columns).where(F.size("spans") == 0).select("_row.*")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words repeat which benchmark items."""
    found = find_passages(documents(spark, root, "doc_id", "text"), read_table(spark, root, "benchmark"), ["doc_id"])
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("_row.doc_id", "n_words", hits.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))
