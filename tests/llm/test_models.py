"""Models by their held-out accuracy, vectors and components by brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import languages, quality, similar_vectors
from cohortlens.llm.components import components


def test_language_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, folder).join(langs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_spans_and_odd_texts(spark):
    # Made-up labelled texts in two languages and scripts.
    words = {"en": "the house and the garden are green", "ru": "дом и сад очень зелёные весной",
             "fr": "le jardin et la maison sont très verts"}
    rows = [(i, words[lang], lang) for i, lang in enumerate(["en", "fr", "ru"] * 5)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [None, "", "123 !", words["ru"], f"{words['en']} {words['en']} {words['fr']} {words['fr']}"]
    found = languages.found_in(texts, model)
    assert [row[0] for row in found[:4]] == ["und", "und", "und", "ru"]
    assert [span["lang"] for span in found[4][2]] == ["en", "fr"]
    assert languages.found_in(["text"], None) == [("und", 0.0, [])]


def test_language_path_is_the_best_of_the_whole_text(spark):
    """Word by word in plain Python, over a long mixed text beside short ones."""
    random = np.random.default_rng(3)
    # Made-up labelled texts of two languages that share many letters.
    rows = [(i, " ".join(random.choice(["alo", "ma", "tero", "sil"] if i % 2 else ["alu", "mo", "taro", "sul"], 30)),
             ["x", "y"][i % 2]) for i in range(40)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [rows[0][1], " ".join(rows[i][1] for i in random.integers(0, 40, 60)), None, "alo", rows[1][1]]
    words = languages.Words(texts)
    scores, want = model.word_scores(words).astype(float), []
    for text in (0, 1, 3, 4):
        own = scores[words.text == text]
        best, came = own[0], []
        for row in own[1:]:
            moved = best.max() - languages.SWITCH
            came.append([k if best[k] >= moved else int(best.argmax()) for k in range(2)])
            best = np.maximum(best, moved) + row
        path = [int(best.argmax())]
        for step in reversed(came):
            path.append(step[path[-1]])
        want += path[::-1]
    assert model.labels(words).tolist() == want and len(set(want)) == 2


def test_quality_held_out_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (rows.loc[rows["quality"] == label, "score"].to_numpy() for label in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.95
    assert rows["score"].between(0, 1).all()


def test_vectors(spark):
    random = np.random.default_rng(4)
    rows = []
    for i in range(60):
        base = random.normal(size=9)
        for noise in (0, 0, 0.02, 0.08):
            rows.append([float(x) for x in base + noise * random.normal(size=9)])
    rows += [None, [0.0] * 9, [float("nan")] * 9, [float("inf")] + [1.0] * 8, [None] + [1.0] * 8]
    table = [(i, row, None if i % 50 == 7 else i // 4 % 2) for i, row in enumerate(rows)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: tuple(row)[1:] for row in similar_vectors.similar_vectors(frame).collect()}
    use = [i for i, row, label in table[:240] if label is not None]
    unit = np.float32([rows[i] for i in use]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([table[i][2] for i in use])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    least = np.array(use)
    for _ in use:
        least = np.minimum(least, np.where(near, least, 1 << 40).min(1))
    want = {i: (0, i, True) for i in range(len(rows))}
    want |= {i: (int(n), int(root), i == root) for i, n, root in zip(use, near.sum(1), least)}
    assert found == want


def test_components(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (250, 5)]
    found = {row.node: row.component for row in components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 5 for i in (5, 7, *range(200, 260))}
