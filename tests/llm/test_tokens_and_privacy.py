"""Token counts and files against the tokenizer library, and personal data.  All texts and data here are made up."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlex.llm import jobs
from chartlex.llm.sanitise import _texts_with, disclosing_terms, find_personal_data, pattern_spans, redact
from chartlex.llm.token_counts import with_token_counts
from chartlex.llm.token_files import pack, read_token_files, unpack, write_token_files
from chartlex.sources.tables import scratch_path

PARTS = ["a", "é", " ", " ", "\n", "\t", "\x1c", "\x85", ",", ".", "'s", "1", "²", "<|endoftext|>",
         "\U0001f600", "the", "  ", "\r\n", "́", "I'm", "Word"]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    return [None, "", "x" * 50_000] + [
        "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 15))) for _ in range(3_000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_and_files_equal_the_library(spark, odd_texts, name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = jobs.tokenizer_file(name)
    library = Tokenizer.from_file(path)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in odd_texts]
    rows = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").repartition(5)
    counted = {r["doc_id"]: r["n_tokens"] for r in with_token_counts(rows, path).collect()}
    assert counted == {i: len(ids) for i, ids in enumerate(want)}
    folder = scratch_path(spark, "token-test")
    write_token_files(rows, folder, path)
    found = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"])
             for r in read_token_files(spark, folder).collect()}
    start = 0
    for i, ids in enumerate(want):
        assert found[i] == (start, len(ids) + 1, zlib.crc32(np.array(ids + [0], "<u4").tobytes()))
        start += len(ids) + 1


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1_000).astype(np.uint32)
    assert (unpack(pack(ids, bits), bits)[:1_000] == ids).all()
    assert len(pack(ids[:0], bits)) == 0


def plain_spans(text):
    """The four patterns as one would first write them."""
    def luhn(digits):
        total = 0
        for i, d in enumerate(map(int, reversed(digits))):
            total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
        return total % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    right = {
        "email": lambda m: True, "ip": lambda m: all(int(p) < 256 for p in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    return [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text)
            if right[k](m.group())]


def test_patterns_equal_their_plain_form():
    rng = random.Random(2)
    for n in range(20_000):
        letters = "1234567890 1 2-.@+()ab_%é0" if n % 2 else "0123456789 -"
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 60)))
        assert pattern_spans(text) == plain_spans(text)


def test_very_long_digit_runs():
    zeros = "0" * 5_000
    assert pattern_spans(f"{zeros}1.2.3.4") == [("ip", 0, 5_007)]
    assert pattern_spans(f"1.2.3.{zeros}") == [("ip", 0, 5_006)]
    assert pattern_spans("7" * 3_000_000) == []


def test_terms_that_reveal_an_address_are_found(spark):
    colours = "red blue green pink grey".split()
    rows = [(i, f"{c} hat {c} coat then Zanderling wrote zan@x.org about {c} shoes and {c} gloves")
            for i, c in enumerate(colours)]
    rows += [(100 + i, f"hat coat then wrote about shoes and gloves {i}") for i in range(80)]
    rows += [(200 + i, "Copied words beside solo@x.org prove nothing") for i in range(9)]
    rows += [(300, None), (301, ""), (302, "Zanderling again")]
    table = spark.createDataFrame(rows, "id long, text string").withColumn("spans", F.lit(1))
    found = find_personal_data(table)
    clean = {r["id"]: r["t"] for r in found.select(
        "id", redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert clean[0] == "red hat red coat then <term> wrote <email> about red shoes and red gloves"
    assert clean[200] == "Copied words beside <email> prove nothing"
    assert (clean[300], clean[301], clean[302]) == (None, "", "<term> again")
    assert find_personal_data(table.limit(0)).count() == 0


def test_a_name_far_from_the_number_it_reveals_is_found(spark):
    """The letters, the name and both numbers are made up."""
    rng = random.Random(5)
    stock = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tim von wup".split()]

    def body():
        return " ".join(rng.choice(stock) for _ in range(60))

    rows = [(i, f"Dear Zanderling\n{body()}\nYours, phone +1 (555) 010-4477") for i in range(6)]
    rows += [(100 + i, f"Dear reader\n{body()}\nYours, phone") for i in range(80)]
    copied = f"Dear Copperfold\n{body()}\n".split(" ")
    for i in range(9):  # copies that differ in one word each
        changed = [*copied[:5 * i + 4], f"changed{i}", *copied[5 * i + 5:]]
        rows.append((200 + i, " ".join(changed) + "Yours, phone +1 (555) 010-9911"))
    found = find_personal_data(spark.createDataFrame(rows, "id long, text string").repartition(4))
    clean = {r["id"]: r["t"] for r in found.select(
        "id", redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    for i in range(6):
        assert clean[i].startswith("Dear <term>\n") and clean[i].endswith("Yours, phone <phone>")
        assert clean[i].count("<term>") == 1
    assert all("<term>" not in clean[i] for i in clean if i >= 100)
    # However the table is split, the same words are found.
    again = find_personal_data(spark.createDataFrame(rows[::-1], "id long, text string").repartition(7))
    assert {r["id"]: r["spans"] for r in again.collect()} == {r["id"]: r["spans"] for r in found.collect()}


def test_texts_are_counted_for_a_table_of_terms(spark):
    texts = spark.createDataFrame([("A b a",), ("b c",), (None,), ("d",), ("b",)], "text string")
    terms = spark.createDataFrame([("a",), ("b",), ("none",)], "term string")
    assert {tuple(r) for r in _texts_with(texts, terms).collect()} == {("a", 1), ("b", 3)}


def test_terms_are_proven_by_different_texts_however_many_copies_come_first(spark):
    # Made-up letters: near copies of one text, and for one of two names also two other texts.
    def letter(seed, name, mail):
        rng = random.Random(seed)
        return " ".join([name, *(f"w{rng.randrange(10**6)}" for _ in range(60)), mail])

    rows = [f"{letter(seed, name, mail)} x{i}" for i in range(150)
            for seed, name, mail in ((1, "Quillon", "q@example.org"), (2, "Tarvish", "t@example.org"))]
    rows += [letter(s, "Quillon", "q@example.org") for s in (3, 4)]
    rows += [letter(s, f"n{s}", "") for s in range(5, 900)]
    texts = spark.createDataFrame([(t,) for t in rows], "text string")
    found = [{r["term"] for r in disclosing_terms(texts.repartition(n)).collect()} for n in (2, 5)]
    assert "quillon" in found[0] and "tarvish" not in found[0] and found[0] == found[1]
