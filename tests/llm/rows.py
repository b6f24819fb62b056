"""Small document tables that tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
SYLLABLES = {"en": "th er on an re he in ed nd ha at en es of or".split(),
             "ru": "по ст но го на ра ко то во ре".split(), "fr": "é au eux ch qu ment elle oi".split()}


def prose(rng, words, lang="en"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(seed=1, n=60):
    """Distinct texts, copies, near copies, shared lines and odd rows."""
    rng = random.Random(seed)
    shared = prose(rng, 12)
    texts = [prose(rng, rng.randint(3, 200)) for _ in range(n)]
    texts += [texts[0]] * 9 + [texts[1].upper()]
    for k in range(12):
        words = prose(random.Random(99), 120).split()
        words[rng.randrange(120)] = f"changed{k}"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 8)}\n  {shared.upper()}\t\n{prose(rng, 5)}\n{shared}" for _ in range(8)]
    texts += [None, None, "", "", " \n\t ", "x", "é", "a b", "\n\n\n", "...", "a" * 300_000, prose(rng, 40_000),
              "same words " * 300, "12.13.14.15 +44 (20) 7946 0958", "\x00\x1c tabs\tand\x85odd blanks"]
    rng.shuffle(texts)
    return [(k * 3, t, rng.choice([*SYLLABLES, None]), rng.choice(["a.example", "b.example", None]),
             None if t is None else len(t), "extra") for k, t in enumerate(texts)]
