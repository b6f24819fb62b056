"""Rule-based quality filter with verdicts on whole hosts.

Every document is measured and held against a few rules.  Failures are
counted per host, and each host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to them, so a host with few documents is
not condemned on little evidence.  Hosts whose shrunk rate stays too high lose
all their documents.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.tables import documents, map_rows, save, text_bytes
from kasa.llm.words import NOT_SPACE, word_hashes, word_spans, window_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.3
MAX_REPEATED_LINES_PERCENT = 50
#: Share of failing documents above which a host is rejected.
MAX_HOST_RATE = 0.6

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))


def measure(text: bytes) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, repeated words and
    lines with a word.

    A word is a run of characters other than ASCII white space; a repeated
    word lies in a window of three words that the text holds more than once.
    """
    starts, ends = word_spans(text, NOT_SPACE)
    chars = len(b"".join(text.translate(None, _CONTINUATION).split()))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    triples = window_hashes(word_hashes(text, starts, ends), 3)
    repeated = 0
    if len(triples):
        _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
        inside = np.zeros(len(starts), bool)
        again = np.flatnonzero(times[which] > 1)
        for k in range(3):
            inside[again + k] = True
        repeated = int(inside.sum())
    return len(starts), chars, symbols, len(lines) - len(set(lines)), repeated, len(lines)


def _measures():
    def run(batch):
        rows = np.array([measure(t or b"") for t in text_bytes(batch["text"])], np.int64).reshape(-1, 6)
        return {"doc_id": batch["doc_id"], "host": batch["host"], **dict(zip((*MEASURES, "n_lines"), rows.T))}
    return run


def host_rates(measured: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk with a beta prior fitted to all hosts.

    ``measured`` has ``host`` and a boolean ``failed``.  The prior's mean and
    weight follow from the mean and variance of the hosts' own rates; where
    these vary no more than chance allows, the prior outweighs the largest host.
    """
    hosts = save(measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("documents")
    all_hosts = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("_mean"), F.var_pop(rate).alias("_variance"),
        F.avg(1 / F.col("documents")).alias("_chance"), F.max("documents").cast("double").alias("_largest"))
    chance = F.col("_mean") * (1 - F.col("_mean"))
    real = F.col("_variance") - chance * F.col("_chance")
    weight = F.when(real > 0, F.least(F.greatest(chance / real - 1, F.lit(1.0)), F.col("_largest"))
                    ).otherwise(F.col("_largest"))
    return (hosts.join(F.broadcast(all_hosts.select("_mean", weight.alias("_weight"))))
            .select("host", "documents", "failures",
                    ((F.col("failures") + F.col("_mean") * F.col("_weight"))
                     / (F.col("documents") + F.col("_weight"))).alias("host_rate")))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures, own verdict (``base_failed``) and final verdict (``kept``).

    ``docs`` has ``doc_id``, ``text`` and the host column.  A null or empty
    text has no words and fails.  Documents without a host are judged alone.
    Repeated rows are judged and counted each.
    """
    measured = save(map_rows(docs.select("doc_id", F.col(host).alias("host"), "text"),
                             "doc_id long, host string, " + ", ".join(f"{m} long" for m in (*MEASURES, "n_lines")), _measures),
                    "measures")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    ruled = measured.withColumn("base_failed", base).withColumn(
        "failed", F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES_PERCENT * F.col("n_lines")))
    rates = save(host_rates(ruled).select("host", "host_rate"), "host-rates")
    return (ruled.join(rates, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= MAX_HOST_RATE)))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents, taking their source as host."""
    return judge(documents(spark, root, "doc_id", "text", "source")).select(
        "doc_id", *MEASURES, "base_failed", "kept", "host", "host_rate")
