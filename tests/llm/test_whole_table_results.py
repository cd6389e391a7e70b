"""The jobs over whole tables, every exactly defined column against a plain-Python version."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from chartlex.llm import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.fixture(scope="module")
def documents(spark, base):
    return {r["doc_id"]: r["text"] for r in jobs.table(spark, base, "documents").collect()}


def as_dict(df, *columns):
    found = [tuple(r) for r in df.select("doc_id", *columns).collect()]
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r[1:] for r in found}


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_shards(spark, base, documents):
    found = as_dict(jobs.sharding_job(spark, base), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    slots = defaultdict(list)
    for doc, (size, crc, law, shard, slot, grown) in found.items():
        body = (documents[doc] or "").encode()
        assert (size, crc, law) == (len(body) + 16, zlib.crc32(body), "key")
        assert 0 <= shard < 40 and grown in (shard, 40)
        slots[shard].append(slot)
    assert found.keys() == documents.keys()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def plain_fingerprint(text):
    words = plain_words(lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, base, documents):
    prints = {doc: plain_fingerprint(text) for doc, text in documents.items()}
    docs = sorted(prints)
    values = np.array([prints[d] for d in docs], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    low = np.arange(len(docs))
    while True:
        lower_still = np.where(near, low[None], len(docs)).min(axis=1)
        if (lower_still == low).all():
            break
        low = lower_still
    want = {d: (f"{prints[d]:016x}", docs[low[i]]) for i, d in enumerate(docs)}
    assert as_dict(jobs.near_duplicates_job(spark, base), "fingerprint", "component_id") == want


def test_text_measures(spark, base, documents):
    want = {}
    for doc, text in documents.items():
        words = plain_words(text)
        lines = Counter(line for line in (text or "").split("\n") if plain_words(line))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     sum(lines.values()) - len(lines), len(repeated),
                     len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    found = as_dict(jobs.divergence_job(spark, base), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept")
    assert {d: r[:-1] for d, r in found.items()} == want
    assert not any(failed and kept for *_, failed, kept in found.values())


def test_benchmark_passages(spark, base, documents):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in jobs.table(spark, base, "benchmark").select("item_id", "text").collect():
        words = terms(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    want = {}
    for doc, text in documents.items():
        words, hit, items = terms(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                names = windows.get(tuple(words[i:i + size]))
                if names:
                    hit.update(range(i, i + size))
                    items |= names
        want[doc] = (len(words), len(hit), len(items), sha256(",".join(sorted(items))),
                     len(hit) > 0 and 20 * len(hit) >= len(words))
    assert as_dict(jobs.decontamination_job(spark, base), "n_words", "n_hit", "n_items", "items_sha256",
                   "contaminated") == want


def luhn(text):
    digits = [int(c) for c in re.findall("[0-9]", text)][::-1]
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
    return 13 <= len(digits) <= 19 and total % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.findall("[0-9]", t)) <= 15)}


def test_personal_data(spark, base, documents):
    want = {}
    for doc, text in documents.items():
        spans = {kind: [m.span() for m in re.finditer(pattern, text or "") if accept(m[0])]
                 for kind, (pattern, accept) in PERSONAL.items()}
        want[doc] = (*map(len, spans.values()),
                     sha256(",".join(f"{k}:{s}:{e}" for k, found in spans.items() for s, e in found)))
    found = as_dict(jobs.personal_data_job(spark, base), "n_email", "n_ip", "n_card", "n_phone",
                    "base_sha256", "spans")
    assert {d: r[:-1] for d, r in found.items()} == want
    for *_, digest, spans in found.values():
        assert sha256(",".join(s for s in spans.split(",") if not s.startswith("term:"))) == digest


def test_tokens(spark, base, documents):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    library = Tokenizer.from_file(jobs.tokenizer_file())
    files, counts, start = {}, {}, 0
    for doc in sorted(documents):
        text = documents[doc] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        counts[doc] = (len(text.encode()), len(ids), len(ids) > 1024)
        files[doc] = (start, len(ids) + 1, zlib.crc32(np.array(ids + [0], "<u4").tobytes()))
        start += len(ids) + 1
    assert as_dict(jobs.token_counts_job(spark, base), "n_bytes", "n_tokens", "over_limit") == counts
    assert as_dict(jobs.token_files_job(spark, base), "start", "n_tokens", "ids_crc32") == files
