"""Straightforward versions of the operators, for small inputs."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

SPACE = " \t\n\r\x0b\x0c"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shared_lines(docs):
    """{doc_id: (lines, dropped, digest of the kept text)}"""
    def key(line):
        key = lower(line.strip(SPACE))
        return key if len(key) >= 10 else None
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    return out


def measures(text):
    text = text or ""
    found = words(text)
    triples = Counter(zip(found, found[1:], found[2:]))
    inside = {i + k for i, t in enumerate(zip(found, found[1:], found[2:])) if triples[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def passages(docs, items):
    """{doc_id: (words, words hit, digest of the items found)}"""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    known = defaultdict(set)
    for item, text in items:
        found = split(text)
        n = min(10, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            known[tuple(found[i:i + n])].add(str(item))
    sizes = {len(k) for k in known}
    out = {}
    for doc, text in docs:
        found, hit, names = split(text), set(), set()
        for n in sizes:
            for i in range(len(found) - n + 1):
                if (window := tuple(found[i:i + n])) in known:
                    hit.update(range(i, i + n))
                    names |= known[window]
        out[doc] = (len(found), len(hit), len(names), digest(",".join(sorted(names))))
    return out


def components(docs):
    """{doc_id: (shingles, component)}, comparing all pairs that share a shingle."""
    sets, holders = {}, defaultdict(list)
    for doc, text in docs:
        found = words(lower(text or ""))
        n = min(5, len(found))
        sets[doc] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()
        for s in sets[doc]:
            holders[s].append(doc)
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for doc in sorted(sets):
        common = Counter(other for s in sets[doc] for other in holders[s] if other < doc)
        for other, n in common.items():
            if 100 * n >= 75 * (len(sets[doc]) + len(sets[other]) - n):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
    return {doc: (len(s), root(doc)) for doc, s in sets.items()}


def personal_data(text):
    """(start, kind, end) of every fixed pattern, straight from its definition."""
    def luhn(digits):
        total = 0
        for k, d in enumerate(map(int, reversed(digits))):
            total += d if k % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
        return total % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(rules)
                  for m in re.finditer(pattern, text) if holds(m[0]))


def _paths(ids, links):
    """{id: smallest id that links lead to}"""
    parent = {x: x for x in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def near_vectors(rows, cosine=0.9):
    """{id: (links, component)}, comparing every pair."""
    usable = {i: v for i, v in rows if i is not None and v and any(v)
              and all(x is not None and math.isfinite(x) for x in v)}
    links = [(a, b) for a in usable for b in usable if a < b and len(usable[a]) == len(usable[b])
             and math.sumprod(usable[a], usable[b]) >= cosine * math.hypot(*usable[a]) * math.hypot(*usable[b])]
    n = Counter(x for link in links for x in link)
    return {i: (n[i], c) for i, c in _paths({i for i, _ in rows}, links).items()}


def spellings(docs, shortest=7, damaged=31, times=10):
    """{word: (form, root, n, near words, n of form)}"""
    n = Counter()
    for doc, text in docs:
        for word in map(lower, re.findall("[A-Za-z\u00C0-\u00FF]+", text or "")):
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            if h % damaged == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            n[word] += len(word) >= shortest
    return variants({w: k for w, k in n.items() if k > 1}, times)


def variants(n, times=10):
    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def last(w):
        return last(form[w]) if w in form else w
    return {w: (form.get(w), last(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
