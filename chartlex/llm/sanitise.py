"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.  A word
in the same text can reveal such data as well: if nearly every text with the word holds the same
address, the word tells as much as the address does.  How much a word discloses is measured
over the whole corpus, by how far it lowers the information that the protected value holds.
Words above a threshold are marked, and redaction puts a general mark in their place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlex.llm.words import plain_words
from chartlex.sources.tables import scratch_path

KINDS = ("email", "ip", "card", "phone", "term")
#: Each pattern takes a whole run of characters at once, so that long runs cost no retries.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Disclosing terms that one pass over the texts looks for.
TERMS_PER_PASS = 200_000
#: Different words whose texts a task counts before it passes them on.
WORDS_PER_TASK = 500_000
#: Texts that share this part of their three-word runs count as copies.
ALIKE = 0.35
_SAMPLES = np.random.default_rng(7).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_octet(digits: str) -> bool:
    """At most 255, however many zeros lead."""
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or "0") <= 255


def _is_card(text: str) -> bool:
    """13 to 19 digits with a right check digit."""
    digits = _digits(text)
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data that patterns find, by kind and place."""
    if not text:
        return []
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m.group(1)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(_is_octet(p) for p in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 13 and _is_card(m.group())]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= len(_digits(m.group())) <= 15]
    return found


def _sketch(words: list[bytes]) -> bytes:
    """One byte per sample of a text's three-word runs.

    The share of equal bytes in two sketches estimates the share of runs that two texts have
    in common.
    """
    runs = {b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs))
    return bytes(int(hashes[np.argmin(hashes * m)]) & 255 for m in _SAMPLES)


@lru_cache(1 << 16)
def _alike(a: bytes, b: bytes) -> bool:
    return sum(map(eq, a, b)) >= ALIKE * len(a)


def _in_different_texts(found: DataFrame, enough: int) -> DataFrame:
    """Pairs ``value`` and ``term`` of ``found`` that stand in ``enough`` texts that differ.

    The first text of each pair, by sketch, removes its copies; the first of the others removes
    its own, and so on.  Every text is compared, and none are gathered in one place.
    """
    @F.pandas_udf("boolean")
    def differ(sketches: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([not _alike(a, b) for a, b in zip(sketches, others)], dtype="bool")

    for _ in range(enough - 1):
        first = found.groupBy("value", "term").agg(F.min("sketch").alias("first"))
        found = found.join(first, ["value", "term"]).where(differ("sketch", "first")).drop(
            "first").checkpoint()
    return found.select("value", "term").distinct()


def _texts_with_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Protected values, other words and sketch of each text that holds a protected value."""
    for batch in batches:
        rows = []
        for text in batch.iloc[:, 0]:
            spans = pattern_spans(text)
            if spans:
                rest, done = [], 0
                for _, start, end in sorted(spans, key=lambda s: s[1]):
                    rest.append(text[done:start])
                    done = max(done, end)
                words = plain_words(" ".join([*rest, text[done:]]))
                rows.append((list({f"{kind}:{text[s:e]}" for kind, s, e in spans}),
                             [w.decode("utf-8", "replace") for w in set(words)], _sketch(words)))
        yield pd.DataFrame(rows, columns=["held", "words", "sketch"])


def _counted_pairs(seen: DataFrame, texts: DataFrame, least: int, threshold: float) -> DataFrame | None:
    """Pairs of a protected value and a word that may reveal it, one row per text with both.

    A word that stands in many more texts than the value cannot reach the threshold, and
    neither can a value or word in fewer than ``least`` texts.  They are left out before any
    pair is formed, so a long list of addresses is not paired with every word beside it.
    """
    held = seen.select("id", "sketch", F.explode("held").alias("value"))
    values = (held.groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
              .where(F.col("with_value") >= least).checkpoint())
    if values.isEmpty():
        return None
    count = float(texts.count())
    # From: disclosure >= threshold, with the value in all of the word's texts at best.
    most = F.pow("with_value", F.lit(threshold)) * F.lit(count ** (1 - threshold)) + 1e-6
    repeated = held.join(values.withColumn("most", most), "value").checkpoint()
    words = seen.join(repeated.groupBy("id").agg(F.max("most").alias("at_most")), "id").select(
        "id", "at_most", F.explode("words").alias("term"))
    # Read back from files, so that Spark knows how many terms there are.
    path = scratch_path(texts.sparkSession, "judged-terms")
    words.select("term").distinct().write.parquet(path)
    counts = _texts_with(texts, texts.sparkSession.read.parquet(path)).where(F.col("with_term") >= least)
    rare = words.join(counts, "term").where(F.col("with_term") <= F.col("at_most")).drop("at_most")
    return (rare.join(repeated, "id").where(F.col("with_term") <= F.col("most"))
            .select("value", "term", "with_value", "with_term", "sketch",
                    F.lit(count).alias("texts")).checkpoint())


def disclosing_terms(df: DataFrame, text: str = "text", least_contexts: int = 3,
                     threshold: float = 0.8) -> DataFrame:
    """``term`` and ``disclosure`` for words that reveal a protected value.

    Disclosure is the share of the value's information, ``-log P(value)``, that the word gives
    away: 1 if the value is in every text with the word, 0 if they are independent.  The word
    may stand anywhere in a text with the value.  Only words that share ``least_contexts``
    different texts with the value are judged, so copies of one text prove nothing, slightly
    changed ones included.
    """
    seen = (df.select(text).mapInPandas(
        _texts_with_values, "held array<string>, words array<string>, sketch binary")
        .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    pairs = _counted_pairs(seen, df.select(text), least_contexts, threshold)
    if pairs is None:
        return seen.select(F.lit("").alias("term"), F.lit(0.0).alias("disclosure")).limit(0)
    chance = F.least(F.col("together") / F.col("with_term"), F.lit(1.0))
    base = F.least(F.col("with_value") / F.col("texts"), F.lit(0.999999))
    telling = (pairs.groupBy("value", "term", "with_value", "with_term", "texts")
               .agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= least_contexts)
               .select("value", "term", (1 - F.log(chance) / F.log(base)).alias("disclosure"))
               .where(F.col("disclosure") >= threshold))
    compared = pairs.join(telling, ["value", "term"], "left_semi").select(
        "value", "term", "sketch").distinct().checkpoint()
    proven = _in_different_texts(compared, least_contexts)
    return (telling.join(proven, ["value", "term"])
            .groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def _slices(terms: DataFrame) -> Iterator:
    """Broadcast maps from term to disclosure, each of about TERMS_PER_PASS terms at most."""
    slices = 1 + terms.count() // TERMS_PER_PASS
    for number in range(slices):
        rows = terms.where(F.pmod(F.xxhash64("term"), F.lit(slices)) == number).collect()
        yield terms.sparkSession.sparkContext.broadcast(
            {r["term"].encode(): r["disclosure"] for r in rows})


def _texts_with(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``with_term``, the number of texts that hold it, for the rows of ``terms``.

    Each task adds up its own texts first, so that it seldom sends more than a row per word.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({
                "term": pd.Series([w.decode("utf-8", "replace") for w in found], dtype="object"),
                "with_term": pd.Series(list(found.values()), dtype="int64")})

        for batch in batches:
            for text in batch.iloc[:, 0]:
                found.update(set(plain_words(text)))
                if len(found) >= WORDS_PER_TASK:
                    yield rows()
                    found.clear()
        yield rows()

    return (texts.mapInPandas(count, "term string, with_term long")
            .join(terms, "term", "left_semi")
            .groupBy("term").agg(F.sum("with_term").alias("with_term")))


def _finder(book):
    """A column function: spans found earlier, or by pattern, and those of terms in ``book``."""
    @F.pandas_udf(SPANS)
    def find(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_all_spans(t, old, book.value) for t, old in zip(texts, found)])

    return find


def find_personal_data(df: DataFrame, text: str = "text", name: str = "spans",
                       threshold: float = 0.8) -> DataFrame:
    """Add ``name``, an array of (kind, start, end) in code points, by kind and then place.

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and ``term``.  Terms inside other spans
    are left to those.  Null and empty texts have no spans.  A column called ``name`` is
    replaced.
    """
    terms = disclosing_terms(df, text, threshold=threshold).checkpoint()
    earlier = F.lit(None).cast(SPANS)
    for book in _slices(terms):
        df = df.withColumn(name, _finder(book)(F.col(text), earlier))
        earlier = F.col(name)
    return df


def _all_spans(text: str | None, earlier, terms: dict[bytes, float]) -> list[dict]:
    spans = [(s["kind"], s["start"], s["end"]) for s in earlier] if earlier is not None \
        else pattern_spans(text)
    if text and terms and not terms.keys().isdisjoint(plain_words(text)):
        taken = [(s, e) for _, s, e in spans]
        spans += [("term", *m.span()) for m in _TERM.finditer(text)
                  if plain_words(m.group())[0] in terms
                  and not any(s < m.end() and m.start() < e for s, e in taken)]
        spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [{"kind": k, "start": s, "end": e} for k, s, e in spans]


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the name of its kind, such as ``<email>``.

    Where spans overlap, the one that starts first names the whole stretch.
    """
    @F.pandas_udf("string")
    def run(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, marks in zip(texts, found):
            parts, done = [], 0
            for s in sorted(marks if t and marks is not None else [], key=lambda s: s["start"]):
                if s["start"] >= done:
                    parts += [t[done:s["start"]], f"<{s['kind']}>"]
                done = max(done, s["end"])
            out.append(None if t is None else "".join([*parts, t[done:]]))
        return pd.Series(out, dtype="object")

    return run(text, spans)
