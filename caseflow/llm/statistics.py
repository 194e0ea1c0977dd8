"""Word, symbol and repetition statistics of whole texts, as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = "[^#*$%&|<>]+"
WINDOW = 5
"""Words in a window when repeats are counted."""


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more in the array, the first time included."""

    def windows(codes: Column) -> Column:
        starts = F.slice(codes, F.lit(1), F.greatest(F.size(codes) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *(F.get(codes, i + k) for k in range(1, WINDOW))))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def again(pairs: Column) -> Column:
        same = lambda pair, i: pair["code"] == F.get(pairs, i)["code"]
        twice = F.filter(pairs, lambda pair, i: F.coalesce(same(pair, i - 1), F.lit(False)) | F.coalesce(same(pair, i + 1), F.lit(False)))
        return bound(F.array_sort(F.transform(twice, lambda pair: pair["at"])), covered)

    def count(codes: Column) -> Column:
        placed = F.array_sort(F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), F.lit(0)).otherwise(bound(placed, again))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return bound(bound(hashed, windows), count).cast("long")


def statistics(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a null text has none of anything.

    Duplicate lines hold a word and equal an earlier line of the same text.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, SPACE), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(NOT_SPACE)))
    return bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
    ))
