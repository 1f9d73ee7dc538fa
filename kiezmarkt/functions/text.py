"""Keyword rules as built-in column expressions.

Every rule matches keywords as substrings of lower-cased text, with no word boundaries and no
Unicode normalisation. The rules are unrolled into ``CASE WHEN`` chains of ``contains`` tests, so
they run inside whole-stage code generation without any Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import (BRANDS, CATEGORY_KEYWORDS, DEFECTS, INTENT_KEYWORDS, LIKE_NEW_WORDS,
                              NEW_WORDS, RULES, WORKING_WORDS, RuleConfig)


def lower_text(c: Column) -> Column:
    """Lower-cased text with null read as empty."""
    return F.lower(F.coalesce(c, F.lit("")))


def joined_text(*cols: Column) -> Column:
    """Columns joined by single spaces, each null read as empty, lower-cased."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(F.coalesce(c, F.lit("")))
    return F.lower(F.concat(*parts))


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _has(col: str, word: str) -> str:
    return f"contains({col}, {_sql_text(word)})"


def _any_sql(col: str, words) -> str:
    return "(" + " OR ".join(_has(col, w) for w in words) + ")"


def _name(text: str) -> str:
    """Quoted name of a lower-cased text column (the rules take column names)."""
    if not isinstance(text, str):
        raise TypeError("rule functions take the name of a lower-cased text column")
    return f"`{text}`"


def capitalize_word(word: str) -> str:
    """First letter upper-cased, the rest lower-cased."""
    return word[:1].upper() + word[1:].lower()


def add_category(df: DataFrame, text: str, rules: RuleConfig = RULES, prefix: str = "") -> DataFrame:
    """Add category, subcategory and category_confidence for the lower-cased column ``text``.

    The first category in list order with any keyword hit wins; its subcategory is its first
    keyword in list order that occurs; the confidence grows with the number of its keywords
    that occur, capped. Every keyword is tested once, into a flag column, and the three
    results are read from the flags; the rules are handed to Spark as SQL expressions, so the
    plan is built in one call per column.
    """
    col = _name(text)
    flags, groups = [], []
    for ci, (_, words) in enumerate(CATEGORY_KEYWORDS):
        names = [f"_kw{ci}_{wi}" for wi in range(len(words))]
        groups.append(names)
        flags += [f"{_has(col, w)} AS {n}" for n, w in zip(names, words)]
    staged = df.selectExpr("*", *flags)
    hit = ["(" + " OR ".join(g) + ")" for g in groups]
    category = ("CASE " + " ".join(f"WHEN {h} THEN {_sql_text(name)}"
                                   for h, (name, _) in zip(hit, CATEGORY_KEYWORDS))
                + f" ELSE {_sql_text(rules.fallback_category)} END")
    sub = "CASE " + " ".join(
        f"WHEN {h} THEN CASE " + " ".join(f"WHEN {n} THEN {_sql_text(capitalize_word(w))}"
                                          for n, w in zip(g, words)) + " END"
        for h, g, (_, words) in zip(hit, groups, CATEGORY_KEYWORDS)) + " END"
    conf = "CASE " + " ".join(
        f"WHEN {h} THEN least({rules.base_confidence!r}D + {rules.confidence_per_hit!r}D * ("
        + " + ".join(f"CAST({n} AS INT)" for n in g) + f"), {rules.max_confidence!r}D)"
        for h, g in zip(hit, groups)) + f" ELSE {rules.no_keyword_confidence!r}D END"
    keep = [f"`{c}`" for c in df.columns]
    return staged.selectExpr(*keep, f"{category} AS {prefix}category", f"{sub} AS {prefix}subcategory",
                             f"CAST({conf} AS DOUBLE) AS {prefix}category_confidence")


def brand_of(text: str) -> Column:
    """The first known brand in list order occurring in ``text``, title-cased, else null."""
    col = _name(text)
    return F.expr("CASE " + " ".join(f"WHEN {_has(col, b)} THEN {_sql_text(b.title())}" for b in BRANDS)
                  + " END")


def defects_of(text: str) -> Column:
    """Labels of every defect stem occurring in ``text``, in fixed list order."""
    col = _name(text)
    items = ", ".join(f"CASE WHEN {_has(col, stem)} THEN {_sql_text(label)} END" for stem, label in DEFECTS)
    return F.expr(f"array_compact(array({items}))")


def condition_of(text: str, defects: str) -> Column:
    """Struct(condition, condition_confidence) by the six-step priority rule."""
    col, d = _name(text), f"size({_name(defects)})"

    def grade(code: str, conf: float) -> str:
        return f"named_struct('condition', {_sql_text(code)}, 'condition_confidence', {conf!r}D)"

    return F.expr(f"CASE WHEN {_any_sql(col, NEW_WORDS)} THEN {grade('neu', 0.85)} "
                  f"WHEN {_any_sql(col, LIKE_NEW_WORDS)} THEN {grade('wie_neu', 0.80)} "
                  f"WHEN {d} >= 3 THEN {grade('akzeptabel', 0.70)} "
                  f"WHEN {d} >= 1 THEN {grade('gut', 0.70)} "
                  f"WHEN {_any_sql(col, WORKING_WORDS)} THEN {grade('gut', 0.75)} "
                  f"ELSE {grade('gut', 0.60)} END")


def intent_of(text: str) -> Column:
    """Reply type of a lower-cased buyer message: the first intent with a keyword hit."""
    col = _name(text)
    return F.expr("CASE " + " ".join(f"WHEN {_any_sql(col, words)} THEN {_sql_text(name)}"
                                     for name, words in INTENT_KEYWORDS) + " ELSE 'custom' END")


def like_pattern(fragment: Column) -> Column:
    """``%fragment%`` with ``%`` and ``_`` kept as wildcards and backslashes taken literally."""
    return F.concat(F.lit("%"), F.replace(fragment, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def like_exact(pattern: Column) -> Column:
    """A whole-value pattern with ``%`` and ``_`` as wildcards and backslashes taken literally."""
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def blank_to_null(c: Column) -> Column:
    """Empty string counts as missing."""
    return F.nullif(c, F.lit(""))
