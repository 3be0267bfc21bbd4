"""Text Column expressions: whitespace and punctuation handling, rule-based sentiment,
cleaning and lemmatizing.

Everything here is built from Spark's string and higher-order array functions, so it
runs inside the JVM on each row's token array with no Python in the loop. Word lists
arrive as small literal sets and maps (see ``operators.text.WordLists``).
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python treats as white space (str.isspace), as a Java regex class.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# ASCII punctuation (Python's string.punctuation), stripped from token edges.
EDGE_PUNCTUATION = string.punctuation
# Anything that is not a letter, digit, underscore or (already normalised) space.
NOT_WORD_OR_SPACE = "[^\\p{L}\\p{N}_ ]"

# Sentiment rule constants of the VADER method (Hutto and Gilbert, 2014).
CAPS_BOOST = 0.733
NEGATION_SCALAR = -0.74
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
NORMALISING_ALPHA = 15.0
NEUTRAL_BAND = 0.05

# Noun suffix rules for lemmatizing (WordNet morphology), in the order they are tried.
NOUN_SUFFIX_RULES = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)


# Literal maps are searched key by key; above this size lookups go through hash buckets.
SMALL_MAP = 64
BUCKET_SIZE = 16


def _map_type(mapping: Mapping[str, object]) -> str:
    values = list(mapping.values())
    return "map<string,string>" if values and isinstance(values[0], str) else "map<string,double>"


def _literal_map(mapping: Mapping[str, object], empty_type: str = "map<string,double>") -> Column:
    if not mapping:
        return F.create_map().cast(empty_type)
    keys = list(mapping)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(mapping[k]) for k in keys])
    )


def _bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets))


def literal_lookup(mapping: Mapping[str, object]):
    """A function key -> value Column for a fixed mapping embedded in the plan.

    Spark searches a map's keys one by one, so a large mapping is split into hash
    buckets (assigned with Spark's own ``hash`` so both sides agree); a lookup picks
    its bucket by position and searches only that bucket's few keys.
    """
    if len(mapping) <= SMALL_MAP:
        small = _literal_map(mapping)
        return lambda key: F.try_element_at(small, key)
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    buckets = 1 << max(1, (len(mapping) // BUCKET_SIZE - 1).bit_length())
    rows = spark.createDataFrame([(k,) for k in mapping], "k STRING").select(
        "k", _bucket_of(F.col("k"), buckets).alias("b")
    ).collect()
    grouped: dict[int, dict] = {b: {} for b in range(buckets)}
    for r in rows:
        grouped[r["b"]][r["k"]] = mapping[r["k"]]
    typ = _map_type(mapping)
    maps = F.array(*[_literal_map(grouped[b], typ) for b in range(buckets)])
    return lambda key: F.try_element_at(F.element_at(maps, _bucket_of(key, buckets) + 1), key)


def _in_set(x: Column, words: Sequence[str]) -> Column:
    # A long IN list becomes a hashed set lookup in the optimizer.
    if not words:
        return F.lit(False)
    return x.isin(list(words))


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of the character ``ch`` in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def sentiment_tokens(text: Column) -> Column:
    """Raw text split on any Unicode space, edge punctuation stripped, 2+ characters."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), UNICODE_SPACE + "+", " ")
    parts = F.filter(F.split(spaced, " "), lambda t: t != F.lit(""))
    # btrim strips a character set from both ends in linear time (a regex alternation
    # such as ^P+|P+$ backtracks quadratically on long punctuation runs).
    stripped = F.transform(parts, lambda t: F.btrim(t, F.lit(EDGE_PUNCTUATION)))
    return F.filter(stripped, lambda t: F.length(t) >= 2)


def _is_all_caps(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _shift(arr: Column, d: int, fill: Column, n: Column) -> Column:
    """``arr`` moved right by ``d`` places, the first ``d`` slots filled (same length)."""
    return F.concat(
        F.array_repeat(fill, F.least(F.lit(d), n)),
        F.slice(arr, 1, F.greatest(n - F.lit(d), F.lit(0))),
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and bind it to the lambda variable of ``body``.

    ``transform`` over a one-element array is Spark SQL's let-binding: however the
    optimizer inlines projections around it, the bound value is computed once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def compound_score(
    text: Column,
    valence: Mapping[str, float],
    boosters: Mapping[str, float],
    negators: Sequence[str],
) -> Column:
    """Rule-based compound sentiment in [-1, 1], rounded to 4 places.

    Per token with valence v != 0: ALL-CAPS emphasis (only when some token is not
    all caps), boosters and negators among the three preceding tokens (applied
    nearest first), and the contrastive "but" weighting; then the sum is pushed away
    from zero by "!" and "?" emphasis and normalised by s / sqrt(s^2 + 15).

    The token arrays are let-bound once per row, and the preceding tokens' booster
    and negator values are shifted copies zipped element-wise, so every lambda reads
    only bound variables and its own element: the work stays linear in the number
    of tokens even when a filter on the result is pushed into the projection.
    """
    raw = F.coalesce(text, F.lit(""))
    val_of = literal_lookup(valence)
    boost_of = literal_lookup(boosters)

    def per_token(z: Column, mixed: Column, but_at: Column) -> Column:
        v0 = z["v"]
        caps = F.when(z["caps"] & mixed, v0 + F.signum(v0) * F.lit(CAPS_BOOST)).otherwise(v0)
        context = F.array(*[
            F.struct(z[f"b{d}"].alias("b"), z[f"n{d}"].alias("n"), F.lit(f).alias("f"))
            for d, f in zip((1, 2, 3), DISTANCE_FACTORS)
        ])

        def step(acc: Column, e: Column) -> Column:
            boosted = acc + F.signum(acc) * e["b"] * e["f"]
            return F.when(e["n"], boosted * F.lit(NEGATION_SCALAR)).otherwise(boosted)

        ctx = F.when(v0 == 0, F.lit(0.0)).otherwise(F.aggregate(context, caps, step))
        i = z["i"]
        weight = (
            F.when(but_at == 0, F.lit(1.0))
            .when(i < but_at - 1, F.lit(BUT_BEFORE))
            .when(i > but_at - 1, F.lit(BUT_AFTER))
            .otherwise(F.lit(1.0))
        )
        return ctx * weight

    def with_lookups(a: Column) -> Column:
        n = a["n"]
        shifted = []
        for d in (1, 2, 3):
            shifted.append(_shift(a["boost"], d, F.lit(0.0), n).alias(f"b{d}"))
            shifted.append(_shift(a["neg"], d, F.lit(False), n).alias(f"n{d}"))
        zipped = F.arrays_zip(a["val"].alias("v"), a["caps"].alias("caps"), a["idx"].alias("i"), *shifted)
        vals = F.transform(zipped, lambda z: per_token(z, a["mixed"], a["but"]))
        return F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)

    def with_tokens(toks: Column) -> Column:
        lows = F.transform(toks, lambda t: F.lower(t))
        caps = F.transform(toks, lambda t: _is_all_caps(t))
        base = F.struct(lows.alias("lows"), caps.alias("caps"))
        return _let(base, lambda b: _let(
            F.struct(
                F.transform(b["lows"], lambda w: F.coalesce(val_of(w), F.lit(0.0))).alias("val"),
                F.transform(b["lows"], lambda w: F.coalesce(boost_of(w), F.lit(0.0))).alias("boost"),
                F.transform(b["lows"], lambda w: _in_set(w, negators)).alias("neg"),
                F.transform(b["lows"], lambda w, i: i).alias("idx"),
                b["caps"].alias("caps"),
                F.size(b["lows"]).alias("n"),
                F.exists(b["caps"], lambda c: ~c).alias("mixed"),
                F.array_position(b["lows"], "but").cast("int").alias("but"),  # 1-based, 0 if none
            ),
            with_lookups,
        ))

    s = _let(sentiment_tokens(text), with_tokens)
    bangs = F.least(count_char(raw, "!"), F.lit(EXCLAMATION_MAX)).cast("double") * F.lit(EXCLAMATION_STEP)
    q = count_char(raw, "?")
    quest = (
        F.when(q > 3, F.lit(QUESTION_MANY))
        .when(q >= 2, q.cast("double") * F.lit(QUESTION_STEP))
        .otherwise(F.lit(0.0))
    )
    return _let(s, lambda sv: F.round(
        _let(F.when(sv == 0, F.lit(0.0)).otherwise(sv + F.signum(sv) * (bangs + quest)),
             lambda e: e / F.sqrt(e * e + F.lit(NORMALISING_ALPHA))),
        4,
    ))


def with_compound_score(
    df: DataFrame,
    text_col: str,
    valence: Mapping[str, float],
    boosters: Mapping[str, float],
    negators: Sequence[str],
    out_col: str = "compound",
) -> DataFrame:
    """Add ``compound_score`` of ``text_col`` as ``out_col``."""
    return df.withColumn(out_col, compound_score(F.col(text_col), valence, boosters, negators))


def sentiment_category(score: Column, band: float = NEUTRAL_BAND) -> Column:
    """<= -band Negative, >= band Positive, otherwise Neutral."""
    return (
        F.when(score <= -band, F.lit("Negative"))
        .when(score >= band, F.lit("Positive"))
        .otherwise(F.lit("Neutral"))
    )


def normalise_for_cleaning(text: Column) -> Column:
    """Lower-case, map Unicode spaces to a space, delete all but letters/digits/_/space."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.regexp_replace(lowered, UNICODE_SPACE, " ")
    return F.regexp_replace(spaced, NOT_WORD_OR_SPACE, "")


def word_tokens(normalised: Column) -> Column:
    """Split on spaces, dropping the empty pieces between repeated spaces."""
    return F.filter(F.split(normalised, " "), lambda t: t != F.lit(""))


def lemmatize_token(
    t: Column, nouns: Sequence[str], exceptions: Mapping[str, str]
) -> Column:
    """Exception lemma, else the shortest listed noun among the token and its
    suffix-rule candidates (earlier candidate wins a tie), else the token."""
    cands = [t]
    for suf, rep in NOUN_SUFFIX_RULES:
        cands.append(
            F.when(
                t.endswith(F.lit(suf)),
                F.concat(t.substr(F.lit(1), F.length(t) - F.lit(len(suf))), F.lit(rep)),
            )
        )
    nounish = F.filter(F.array(*cands), lambda c: c.isNotNull() & _in_set(c, nouns))
    best = F.aggregate(
        nounish,
        F.lit(None).cast("string"),
        lambda acc, c: F.when(acc.isNull() | (F.length(c) < F.length(acc)), c).otherwise(acc),
    )
    exc = literal_lookup(exceptions)(t) if exceptions else F.lit(None).cast("string")
    return F.coalesce(exc, best, t)


def with_clean_tokens(
    df: DataFrame,
    text_col: str,
    stopwords: Sequence[str],
    nouns: Sequence[str],
    exceptions: Mapping[str, str],
    out_col: str = "tokens",
) -> DataFrame:
    """Add the token array of the cleaned text: normalise, split, drop stop words,
    lemmatize. Joining it with single spaces gives the cleaned text."""
    staged = df.withColumn("_cl_toks", word_tokens(normalise_for_cleaning(F.col(text_col))))
    kept = F.filter("_cl_toks", lambda t: ~_in_set(t, stopwords))
    return staged.withColumn(
        out_col, F.transform(kept, lambda t: lemmatize_token(t, nouns, exceptions))
    ).drop("_cl_toks")


def keyword_count(tokens: Column, keywords: Sequence[str]) -> Column:
    """How many tokens equal one of ``keywords``; repeats count."""
    return F.size(F.filter(tokens, lambda t: _in_set(t, keywords))).cast("bigint")
