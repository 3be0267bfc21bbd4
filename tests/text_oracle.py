"""Plain-Python statement of the review rules, row at a time, used as the test oracle."""

from __future__ import annotations

import math
import string

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(
    chr(c) for c in range(0x2000, 0x200B)) + "    　"
RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
         ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]


def _split_spaces(text: str) -> list[str]:
    for ch in SPACES:
        text = text.replace(ch, " ")
    return [t for t in text.split(" ") if t]


def _caps(t: str) -> bool:
    return t == t.upper() and t != t.lower()


def compound(text, valence, boosters, negators) -> float:
    if text is None:
        text = ""
    toks = [t.strip(string.punctuation) for t in _split_spaces(text)]
    toks = [t for t in toks if len(t) >= 2]
    lows = [t.lower() for t in toks]
    mixed = any(not _caps(t) for t in toks)
    vals = []
    for i, w in enumerate(lows):
        v = valence.get(w, 0.0)
        if v != 0:
            if _caps(toks[i]) and mixed:
                v += math.copysign(0.733, v)
            for d, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if i - d < 0:
                    break
                p = lows[i - d]
                if p in boosters:
                    v += (0.0 if v == 0 else math.copysign(1.0, v)) * boosters[p] * f
                if p in negators:
                    v *= -0.74
        vals.append(v)
    if "but" in lows:
        b = lows.index("but")
        vals = [v * 0.5 if i < b else v * 1.5 if i > b else v for i, v in enumerate(vals)]
    s = 0.0
    for v in vals:
        s += v
    if s != 0:
        q = text.count("?")
        amp = min(text.count("!"), 4) * 0.292 + (0.96 if q > 3 else 0.18 * q if q >= 2 else 0.0)
        s += math.copysign(amp, s)
    return s / math.sqrt(s * s + 15)


def category(c: float) -> str:
    return "Negative" if c <= -0.05 else "Positive" if c >= 0.05 else "Neutral"


def clean_tokens(text, stops, nouns, exceptions) -> list[str]:
    t = (text or "").lower()
    for ch in SPACES:
        t = t.replace(ch, " ")
    t = "".join(ch for ch in t if ch == " " or ch == "_" or ch.isalpha() or ch.isdigit()
                or ch.isnumeric())
    out = []
    for tok in (x for x in t.split(" ") if x):
        if tok in stops:
            continue
        if tok in exceptions:
            out.append(exceptions[tok])
            continue
        best = None
        for c in [tok] + [tok[: len(tok) - len(s)] + r for s, r in RULES if tok.endswith(s)]:
            if c in nouns and (best is None or len(c) < len(best)):
                best = c
        out.append(best or tok)
    return out
