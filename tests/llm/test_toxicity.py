"""The toxicity classifier: accuracy on held-out rows and odd inputs. All texts are made up."""

import random

from transitlake.llm import toxicity

# Invented stand-ins for insults, one stem for each language.
RUDE = {"en": ["grobble", "grobbling", "snarfed"], "de": ["plonkig", "plonkheit", "plonkt"]}


def _rows(n):
    rng = random.Random(3)
    plain = {"en": "the of and to is was that with for".split(), "de": "der die und das nicht ist mit auf".split()}
    for k in range(n):
        lang = rng.choice(["en", "de"])
        rare = ["".join(rng.choice("aeinrst") for _ in range(4)) for _ in range(60)]
        words = rare + [rng.choice(plain[lang]) for _ in range(60)]
        toxic = k % 6 == 0
        if toxic:
            words += rng.sample(RUDE[lang], 2)
        rng.shuffle(words)
        yield k, " ".join(words).capitalize(), int(toxic)


def test_held_out_accuracy(spark):
    rows = list(_rows(1500))
    odd = [(-1, None, "x"), (-2, "", "x"), (-3, " ,.", "x"), (-3, "the " * 50_000, "x"), (None, "grobble", "x")]
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows] + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(-1, None), (-2, 7)], "doc_id long, toxic int")
    net = toxicity.train(docs, labels)
    held = docs.join(labels.where("toxic in (0, 1)"), "doc_id").where(toxicity.is_held_out())
    truth = {r.doc_id: r.toxic for r in held.collect()}
    got = {r.doc_id: r.score for r in toxicity.score(docs, net).collect()}
    assert len(truth) > 200 and len(got) == len({r[0] for r in rows} | {-1, -2, -3, None})
    assert sum((got[k] >= 0.5) == y for k, y in truth.items()) / len(truth) > 0.97
    assert sum(got[k] >= 0.5 for k, y in truth.items() if y) >= 0.9 * sum(truth.values())
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 1
    assert kept.count() == len(rows) + len(odd) - sum(s >= 0.5 for k, s in got.items() if k is not None)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, none).count() == 2
    assert toxicity.without_toxic(docs.limit(0), none).count() == 0


def test_recall_on_stored_documents(spark, data_dir):
    """Nine in ten held-out toxic documents are found, and few others are taken for such."""
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic in (0, 1)")
    judged = toxicity.document_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in judged}
    assert n[1, 1] >= 9 * n.get((1, 0), 0) and n.get((0, 1), 0) <= 0.02 * n[0, 0], n
