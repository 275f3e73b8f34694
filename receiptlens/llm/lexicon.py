"""How texts look to the toxicity model: lexicon words and a few densities."""

from __future__ import annotations

import math

#: Lengths of the word beginnings that may enter the lexicon.
STEMS = (4, 5, 6)
#: Words between a lexicon word and a pronoun that count as near.
NEAR = 3
#: Words whose weight a task remembers.
MAX_WORDS = 150_000

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta vous votre tú ti usted ustedes".split()
)
#: Characters that stand for letters in words spelt to pass filters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
#: Punctuation dropped from words before they are looked up.
MARKS = str.maketrans("", "", ".,;:!?*_-+~^'\"()[]{}<>|/\\#%&=")

FEATURES = [
    "log_words",
    "lexicon_density",
    "lexicon_weight",
    "lexicon_distinct",
    "strongest_term",
    "near_second_person",
    "second_person",
    "capitals",
    "punctuation",
    "exclamations",
    "obfuscated",
]


def plain(word: str) -> str:
    """The word in lower case without punctuation, lookalikes read as letters."""
    bare = word.translate(MARKS).lower()
    return bare if bare.isdigit() else bare.translate(LOOKALIKES)


def terms(word: str) -> list[str]:
    """What a plain word can match in a lexicon: itself, and its beginnings with a ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class Weights(dict):
    """Lexicon weight of each word as written; remembers the words it has met."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        weight = max((self.lexicon.get(t, 0.0) for t in terms(plain(word))), default=0.0)
        if len(self) < MAX_WORDS and len(word) < 100:
            self[word] = weight
        return weight


def describe(text: str, weights: Weights) -> list[float]:
    """The text's features, in the order of ``FEATURES``; all 0 without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    found = [(i, words[i], w) for i, w in enumerate(map(weights.__getitem__, words)) if w]
    near = 0
    for i, _, _ in found:
        around = words[max(0, i - NEAR) : i + NEAR + 1]
        near += any(w.translate(MARKS).lower() in SECOND_PERSON for w in around)
    hidden = sum(1 for _, w, _ in found if w.strip(".,;:!?").lower() != plain(w))
    lower = text.lower()
    chars = len(text)
    return [
        math.log1p(n),
        100 * len(found) / n,
        sum(w for _, _, w in found) / math.sqrt(n),
        float(len({plain(w) for _, w, _ in found})),
        max((w for _, _, w in found), default=0.0),
        100 * near / n,
        100 * sum(lower.count(f" {p} ") for p in ("you", "your", "du", "tu", "usted", "vous")) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(text.count, ".,;:?*#%&$")) / chars,
        text.count("!") / chars,
        100 * hidden / n,
    ]
