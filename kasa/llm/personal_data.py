"""Personal data in texts: fixed patterns, and what can only be found by voting.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
patterns.  Passwords, tokens and the like have none, so every long word with a
digit is a candidate on which three labelers vote: its shape, a word list for
what stands before it, and the punctuation between the two.  Names of people and
postal addresses have labelers of their own (``people``).  For each of the three
kinds, expectation maximisation estimates from all votes how reliable each labeler
is, and a classifier trained on the resulting probabilities decides about each
candidate.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import reduce
from itertools import accumulate
from operator import or_

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm import people
from kasa.llm.tables import documents, map_rows, save

KINDS = ("email", "ip", "card", "phone", "secret", "name", "address")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Words that name a credential or a personal number.
NAMES = frozenset("""account api_key apikey auth credential iban key passcode passport passwd password
    passwort pin pwd secret session ssn token""".split())
_DIGIT = re.compile("[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9_]++")
_BEFORE = re.compile(r"([A-Za-z_]+)([\s\"':=]*)$")
_MIN_TOKEN = 8
_LABELERS = 3

SPANS = "array<struct<start:long,kind:int,end:long>>"
CANDIDATES = "array<struct<start:long,kind:int,end:long,signs:int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if k % 2 else d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str):
    """An address starts as far before its @ as the name reaches, but not
    inside the address before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all fixed patterns, leftmost first within a kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 37 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, signs) of long words with a digit outside ``taken`` spans.

    ``signs`` packs the three votes, the length class and the class of the share
    of digits; all that is known about a candidate."""
    found, at = [], 0
    starts = [a for a, _, _ in taken]
    reach = list(accumulate((b for _, _, b in taken), max))
    while digit := _DIGIT.search(text, at):
        before = text[at:digit.start()]
        start = digit.start() - len(before) + len(before.rstrip(_LOCAL[:62] + "_"))
        at = _TOKEN.match(text, digit.start()).end()
        before_end = bisect_left(starts, at)
        if at - start < _MIN_TOKEN or before_end and reach[before_end - 1] > start:
            continue
        word = text[start:at]
        digits = sum(c.isdigit() for c in word)
        name = _BEFORE.search(text[max(0, start - 40):start])
        votes = (digits < len(word) and digits >= 2 and len(word) >= 12,
                 bool(name) and name[1].lower() in NAMES,
                 bool(name) and any(c in name[2] for c in "=:"))
        signs = sum(v << k for k, v in enumerate(votes))
        signs += min(len(word) // 8, 7) * 8 + 4 * digits // (len(word) + 1) * 64
        found.append((start, 4, at, signs))
    return found


def people_candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, signs) of possible names and addresses outside ``taken``
    spans; no name is looked for in what has a word for streets and a number."""
    places = _outside(people.addresses(text), [(a, b) for a, _, b in taken])
    streets = [(a, b) for a, b, signs in places if signs & 1]
    names = people.names(text, [(a, b) for a, _, b in taken])
    names = _outside(names, sorted([(a, b) for a, _, b in taken] + streets))
    return [(a, 5, b, signs) for a, b, signs in names] + [(a, 6, b, signs) for a, b, signs in places]


def _outside(found: list[tuple[int, int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """The spans that overlap none of ``taken``, which is in order."""
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    return [span for span in found if reach[bisect_left(starts, span[1])] <= span[0]]


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks a true case.

    ``votes`` is (patterns, labelers) of 0 and 1.  Starts from the majority and
    re-estimates in turn how often each labeler says yes to true and to false
    cases, and how likely each pattern is to be true."""
    true = np.where(votes.mean(axis=1) > 0.5, 0.9, 0.1)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - true), counts * true])
        share = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        yes = (weight @ votes + 1) / (weight.sum(axis=1, keepdims=True) + 2)
        each = np.log(share)[:, None] + np.log(yes) @ votes.T + np.log(1 - yes) @ (1 - votes).T
        true = 1 / (1 + np.exp(np.clip(each[0] - each[1], -30, 30)))
    return true


def train(counts: dict[int, int]) -> set[int]:
    """The ``signs`` that the classifier accepts, from how often each occurs."""
    if not counts:
        return set()
    signs = np.array(sorted(counts))
    many = np.array([counts[s] for s in signs], float)
    votes = (signs[:, None] >> np.arange(_LABELERS)) & 1
    true = reliabilities(votes, many)
    x = np.column_stack([np.ones(len(signs)), votes, (signs // 8 % 8) / 7, signs // 64 / 3])
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps of logistic regression on soft labels
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (many * (true - p)) - w
        w += np.linalg.solve((x.T * (many * p * (1 - p))) @ x + np.eye(len(w)), slope)
    return set(signs[x @ w > 0].tolist())


def _find():
    def run(batch):
        out = {"doc_id": batch["doc_id"], "base": [], "more": []}
        for text in batch["text"].to_pylist():
            base = base_spans(text or "")
            out["base"].append([{"start": a, "kind": k, "end": b} for a, k, b in base])
            out["more"].append([{"start": a, "kind": k, "end": b, "signs": s}
                                for a, k, b, s in candidates(text or "", base) + people_candidates(text or "", base)])
        return out
    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) for every row: spans as (start, kind, end) in
    characters, end exclusive, ``kind`` counting KINDS from 0.

    A null text is empty, texts and words of any length are searched whole, and
    repeated rows get equal results.  All candidates of all texts take part in the
    votes.  Added spans never overlap those of fixed patterns.
    """
    found = save(map_rows(docs.select("doc_id", "text"), f"doc_id long, base {SPANS}, more {CANDIDATES}", _find),
                 "personal-data")
    counts = found.select(F.explode("more").alias("m")).groupBy("m.kind", "m.signs").count().collect()
    accepted = {kind: sorted(train({signs: n for k, signs, n in counts if k == kind})) for kind in (4, 5, 6)}
    kept = F.filter("more", lambda s: reduce(or_, [(s["kind"] == k) & s["signs"].isin(v) for k, v in accepted.items()]))
    bare = F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "base", bare.alias("added"))


def _written(spans):
    """Spans as kind:start:end, comma-joined, by start and then kind."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def find_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the fixed patterns' spans, and all spans."""
    found = find_personal_data(documents(spark, root, "doc_id", "text"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _written(F.concat("base", "added")).alias("spans"))
