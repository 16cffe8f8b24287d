"""The rows that each stage of the pipeline keeps, on a small corpus made up for the test."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from lakeshelf.llm.tables import stored
from lakeshelf.session import new_dir

PASSAGE = "\n".join(f"line {n} of a long passage that stands in ten of the texts word for word" for n in range(6))


def prose(seed: int, words: int) -> str:
    drawn = np.random.default_rng(seed).integers(0, 3000, words)
    return " ".join(f"w{n}" + ("\n" if i % 12 == 11 else "") for i, n in enumerate(drawn))


def corpus() -> dict[int, str]:
    texts = {i: prose(i, 80) for i in range(400)}
    texts |= {i: texts[i].upper() for i in range(0, 400, 4)}  # shouting, labelled as poor
    texts |= {i: f"{texts[i]}\n{PASSAGE}\n{prose(1000 + i, 30)}" for i in range(1, 41, 4)}
    # Groups of three short texts that differ in their last word.
    return texts | {500 + 3 * g + k: f"{prose(2000 + g, 22)} end{k}" for g in range(10) for k in range(3)}


def classes(texts: dict[int, str]) -> list[set[int]]:
    """Groups linked by a Jaccard similarity of 0.8 of their five-word shingles, by comparing all pairs."""
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} for i, t in texts.items() if (w := t.split())}
    group = {i: {i} for i in texts}
    for i in sets:
        for j in sets:
            if i < j and group[i] is not group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group[i] |= group[j]
                group |= dict.fromkeys(group[j], group[i])
    return list({id(g): g for g in group.values()}.values())


def test_every_stage_keeps_what_it_should(spark):
    folder, texts = new_dir(spark, "corpus"), corpus()
    rows = [(i, t, ("en", "en", "de", "fr", "es")[i % 5], ("web", "web", "book")[i % 3], len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = [texts]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept = docs.collect()
        found.append({r.doc_id: r.text for r in kept})
        assert len(kept) == len(found[-1]) and all(r.n_chars == len(r.text) for r in kept)
    _, good, single, different, mixed = found
    assert good == {i: t for i, t in texts.items() if i >= 400 or i % 4}

    assert sum(PASSAGE.split("\n")[2] in t for t in good.values()) == 10
    assert [i for i, t in single.items() if PASSAGE.split("\n")[2] in t] == [1]
    assert all(single[i] == good[i] for i in range(400) if i % 4 and not (i % 4 == 1 and i < 41))

    groups = classes(single)
    assert len(different) == len(groups) < len(single) and all(len(g & different.keys()) == 1 for g in groups)
    assert all(single[i] == t for i, t in different.items())

    assert mixed.items() <= different.items() and len(mixed) > 0.3 * len(different)

    pieces, filled = defaultdict(int), defaultdict(int)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    for p in packed:
        pieces[p.doc_id] += len(p.ids) // 4
        filled[p.sequence_id] += len(p.ids) // 4
    assert pieces == {p.doc_id: p.doc_tokens for p in packed} and pieces.keys() == mixed.keys()
    assert max(filled.values()) <= 1024
