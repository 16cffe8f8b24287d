"""Fingerprint components, spelling forms and whitening on small made-up rows, against plain Python."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from lakeshelf.llm.simhash import close_links, simhash_components
from lakeshelf.llm.spelling import near_words, spelling_forms
from lakeshelf.llm.whitening import whiten

EXTRA = ", bits long, root string, variant int, word string, n int, x int, id string"


def frame(spark, rows: list[tuple], schema: str):
    """The rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "r", 2, "w", 3, 4, "i") for r in rows], schema + EXTRA)


def smallest_reachable(links: list[tuple[int, int]], nodes: int) -> list[int]:
    root = list(range(nodes))
    for a, b in links * nodes.bit_length() * 4:
        root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_and_their_components(spark):
    draw = np.random.default_rng(3)
    base = [f"w{n}" for n in draw.integers(0, 500, 400)]
    texts = [None, "", " \n", "One", "one", "two words", "É x\x0b\x1f é", "long " * 50_000 + "end"]
    for changes in range(60):
        text = list(base)
        for i in draw.choice(400, changes % 4, replace=False):
            text[i] = "new"
        texts.append("\n ".join(text))
    expected = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        counts = sum((Counter(b for b in range(64) if h >> b & 1) for h in (xxhash.xxh64_intdigest(s, 42) for s in shingles)), Counter())
        expected.append(sum(1 << b for b, n in counts.items() if 2 * n > len(shingles)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (expected[i] ^ expected[j]).bit_count() <= 2]
    roots = smallest_reachable(links, len(texts))
    docs = frame(spark, [*enumerate(texts), (20, texts[20]), (None, texts[30]), (None, "alone without an id")], "doc_id int, text string")
    found = simhash_components(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found if r.doc_id is not None) == sorted(
        (i, f"{expected[i]:016x}", roots[i]) for i in [*range(len(texts)), 20])
    assert {r.component_id for r in found if r.doc_id is None} == {roots[30], None}
    assert len(set(roots)) < len(set(expected)) and simhash_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_all_fingerprints_within_any_radius(spark, radius):
    draw = np.random.default_rng(radius)
    values = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(80):
        value = int(draw.integers(-(1 << 63), (1 << 63) - 1))
        for _ in range(4):
            values.add(value)
            for b in draw.choice(64, int(draw.integers(1, 5)), replace=False):
                value ^= (1 << int(b)) - (1 << 64 if b == 63 else 0)
    values = sorted(values)
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    expected = smallest_reachable([(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if apart(a, b) <= radius], len(values))
    found = close_links(spark.createDataFrame([(v,) for v in values], "bits long"), radius).collect()
    assert all(apart(r.bits, r.hub) <= radius for r in found)
    assert smallest_reachable([(values.index(r.bits), values.index(r.hub)) for r in found], len(values)) == expected


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    return a != b and (any(a == b[:k] + b[k + 1:] for k in range(len(b))) or
                       len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1)


def test_near_words_match_brute_force_in_one_and_in_many_blocks(spark):
    draw = np.random.default_rng(8)
    words = {"".join(draw.choice(list("abé"), int(draw.integers(2, 8)))) for _ in range(400)} | {"x" * 30_000, "x" * 30_001, "y" + "x" * 29_999}
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    expected = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    for block in (4_000, 40):
        assert {(r.word, r.near) for r in near_words(counts, block).collect()} == expected


def test_spelling_forms_lead_to_the_most_frequent_spelling(spark):
    # Made-up words and misspellings.
    times = {"weather": 500, "weathr": 90, "wethr": 400, "weathrs": 10, "weatherz": 101, "lonely": 7, "rare": 50, "seldom": 4,
             "straße": 25, "strase": 5, "strasze": 5, "colour": 6, "colxur": 30, "colyur": 30}
    texts = [None, "", "12 !?", *(f"{w.capitalize() if i % 2 else w}, " * n for i, (w, n) in enumerate(times.items()))]
    docs = frame(spark, list(enumerate(texts)), "doc_id int, text string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(docs).collect()}
    assert found == {
        "weather": (None, "weather", 500, 2, None), "weathr": ("weather", "weather", 90, 2, 500), "weathrs": ("weathr", "weather", 10, 1, 90),
        "weatherz": (None, "weatherz", 101, 1, None), "lonely": (None, "lonely", 7, 0, None), "straße": (None, "straße", 25, 1, None),
        "strase": ("straße", "straße", 5, 2, 25), "strasze": (None, "strasze", 5, 1, None),
        "colour": ("colxur", "colxur", 6, 2, 30), "colxur": (None, "colxur", 30, 2, None), "colyur": (None, "colyur", 30, 2, None)}
    assert spelling_forms(docs.limit(0)).count() == 0


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] + [0.0] * 5), (404, [1.0]), (405, []), (7, rows[7][1]), (None, rows[8][1])]
    grid = np.floor(256 * vectors.astype(float)).astype(int)
    n, sums = len(grid), grid.sum(0)
    variances, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    docs = frame(spark, rows + odd, "vec_id long, embedding array<float>")
    found = whiten(docs).toPandas()
    assert len(found) == 4 * 302 and (found.n == n).all() and (found.identity_error < 1e-9).all()
    for k in range(1, 5):
        own = found[(found.component == k) & found.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        expected = (grid - sums / n) @ axes[:, -k] / np.sqrt(variances[-k])
        assert np.allclose(own.whitened, expected) or np.allclose(own.whitened, -expected)
        assert own.deviation.tolist() == ((n * grid - sums) ** 2).sum(1).tolist()
        assert own.explained.iloc[0] == pytest.approx(variances[-k] / variances.sum())
    assert whiten(docs.limit(0)).count() == 0


def test_whitening_of_flat_and_of_huge_vectors(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>")).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in same] == [(1, 0, None, None)] * 4
    huge = [(1, [1e15, 0.0]), (2, [-1e15, 1e15]), (3, [3e15, 5.0])]
    found = whiten(spark.createDataFrame(huge, "vec_id int, embedding array<double>")).collect()
    assert len(found) == 6 and all(r.deviation is None and r.identity_error < 1e-9 for r in found)
