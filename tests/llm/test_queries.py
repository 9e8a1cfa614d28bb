"""Every column of the corpus queries over stored tables, against plain loops and the public libraries."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tabular_insights.config import read_table
from tabular_insights.llm import queries
from tabular_insights.llm.common import tokenizer_file
from tabular_insights.llm.distinct_word_bpe import SPLIT_PATTERN, rank_encoding


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}


def digest(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


#: Pattern and test of each kind, without the speed-ups of the library's own patterns.
KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def test_private_data(spark, folder, texts):
    rows = queries.document_private_data(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        found = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, (pattern, valid)) in enumerate(KINDS.items()) for m in re.finditer(pattern, texts[r.doc_id]) if valid(m[0])
        ]
        base = [name for *_, name in sorted(found)]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(i == k for _, k, _ in found) for i in range(4)]
        assert r.base_sha256 == digest(",".join(base))
        spans = [s for s in r.spans.split(",") if s]
        assert [s for s in spans if not s.startswith("term:")] == base
        starts = [int(s.split(":")[1]) for s in spans]
        assert starts == sorted(starts)


def test_byte_tokens(spark, folder, texts):
    ranks = rank_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))._mergeable_ranks
    library = tiktoken.Encoding("x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        expected.append((i, len(ids), digest(" ".join(map(str, ids))), digest(text)))
    assert sorted(map(tuple, queries.document_byte_tokens(spark, folder).collect())) == sorted(expected)


def test_token_counts_and_files(spark, folder, texts):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, folder).collect()}
    assert counts == {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in texts.items()}
    files = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.document_token_files(spark, folder).collect()}
    start = 0
    for i in sorted(texts):
        own = np.array([*ids[i], 2], dtype="<u4")
        assert files.pop(i) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert not files


def test_mix(spark, folder, texts):
    sources = {r.doc_id: r.source for r in read_table(spark, folder, "documents").collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    of_source = Counter()
    for i, n in size.items():
        of_source[sources[i]] += n
    ordered = sorted(of_source, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}
    # Sources fill at one pace by weight until they are full.
    full, level = {s: 3 * of_source[s] for s in ordered}, (0.0, 1.0 + 3 * sum(size.values()))
    for _ in range(200):
        middle = sum(level) / 2
        short = sum(min(full[s], weight[s] * middle) for s in ordered) < sum(size.values())
        level = (middle, level[1]) if short else (level[0], middle)
    taken = Counter()
    rows = queries.document_mix(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        s = sources[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], of_source[s]) and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(min(full[s], weight[s] * level[0]), rel=1e-9)
        taken[s] += r.taken
    assert all(abs(taken[s] - min(full[s], weight[s] * level[0])) <= 1 for s in ordered)


def test_languages_and_quality(spark, folder, texts):
    """Accuracy is tested with the operators, on more documents."""
    known = {r.lang for r in read_table(spark, folder, "documents").collect()} - {None}
    rows = queries.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        lettered = any(c.isalpha() for c in texts[r.doc_id])
        assert r.lang_pred in known if lettered else r.lang_pred == "und"
    rows = queries.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert r.predicted == int(r.score >= 0.3)


def nearest(scores: dict, k: int = 5) -> list:
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_vector_searches(spark, folder):
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    usable = {r.vec_id: np.array(r.embedding, dtype=float) for r in rows if r.embedding is not None and None not in r.embedding}
    usable = {i: x for i, x in usable.items() if np.isfinite(x).all()}
    whole = {i: np.floor(256 * x).astype(int) for i, x in usable.items()}
    asked = [i for i in usable if i % 50 == 0]
    products = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.largest_products(spark, folder).collect()}
    for q in asked:
        scores = {i: int(x @ whole[q]) for i, x in whole.items() if i != q}
        for rank, i in enumerate(nearest(scores), 1):
            assert products.pop((q, rank)) == (i, scores[i])
    assert not products

    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, folder).collect()}
    asked = [q for q in asked if usable[q].any()]
    assert sorted(found) == sorted((q, rank) for q in asked for rank in range(1, 6))
    hits = 0
    for q in asked:
        cosine = {i: x @ usable[q] / np.linalg.norm(x) / np.linalg.norm(usable[q]) for i, x in usable.items() if i != q and x.any()}
        own = [found[q, rank] for rank in range(1, 6)]
        assert all(score == pytest.approx(cosine[i], abs=1e-12) for i, score in own)
        assert own == sorted(own, key=lambda pair: (-pair[1], pair[0]))
        hits += len({i for i, _ in own} & set(nearest(cosine)))
    assert hits >= 0.9 * 5 * len(asked)
