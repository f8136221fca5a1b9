"""Disguised words are restored, and held-out texts are told apart. All insults and disguises are made up for the tests."""

import random

import pyarrow as pa
import pytest

from beatwise.llm import queries
from beatwise.llm.toxicity import Channel, learn_characters, learn_toxicity, plain_words, score_toxicity

INSULTS = ["stupid", "loser", "moron", "pathetic"]
PLAIN = "the and with of people river stone letter winter market window garden silver machine planet morning to is it was".split()
DOCS, LABELS = "doc_id long, text string", "doc_id long, toxic int"


def _texts(dice, count):
    """Texts of plain words, a quarter of them with one or two insults: (doc_id, text, toxic)."""
    for i in range(count):
        words = dice.choices(PLAIN, k=dice.randrange(8, 60))
        toxic = i % 4 == 0
        for _ in range(dice.randrange(1, 3) * toxic):
            words.insert(dice.randrange(len(words)), dice.choice(INSULTS))
        yield i, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def learned(spark):
    rows = list(_texts(random.Random(1), 600))
    docs = spark.createDataFrame([r[:2] for r in rows], DOCS)
    return learn_toxicity(docs, spark.createDataFrame([(i, toxic) for i, _, toxic in rows], LABELS))


@pytest.mark.parametrize("disguised", [
    "5tup1d", "STUUUPID", "stuupid", "$tupid", "s t u p i d", "s.t.u.p.i.d", "s  t  u  p  i  d", "l0$er", "m0r0n!!!", "p4the71c"])
def test_disguised_words_are_found(learned, disguised):
    plain = {"s": "stupid", "$": "stupid", "5": "stupid", "l": "loser", "m": "moron", "p": "pathetic"}[disguised[0].lower()]
    scores, reasons = learned.score(pa.array([f"the river {disguised} was it", "the river was it"]))
    if disguised == "s  t  u  p  i  d":
        # Gaps as wide as those between spelled-out words leave single letters.
        assert scores[0] < 0.3
    else:
        assert scores[0] > 0.9 and reasons == [[plain], []]


def test_plain_words_stay(learned):
    text = "The letter was 24 to 7, with and it. Ärger über Öl; niño, été!"
    words, owner = plain_words(pa.array([text, None, ""]), learned.channel)
    found = [words.data[s:e].tobytes().decode() for s, e in zip(words.start, words.end)]
    assert set("the letter was 24 to 7 with and it Ärger über Öl niño été".split()) <= set(found) and set(owner) == {0}


def test_held_out_texts_are_told_apart(spark, learned):
    rows = list(_texts(random.Random(2), 200))
    scored = score_toxicity(spark.createDataFrame([r[:2] for r in rows], DOCS), learned)
    score = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert all((score[i] >= 0.3) == bool(toxic) for i, _, toxic in rows)


def test_copies_of_a_toxic_text_teach_nothing_about_its_other_words(spark):
    rows = list(_texts(random.Random(3), 400))
    rows += [(1000 + i, "stupid zebra crossing near the violet harbour", 1) for i in range(80)]
    rows += [(2000 + i, "a violet harbour with a zebra", 0) for i in range(8)]
    docs = spark.createDataFrame([r[:2] for r in rows], DOCS)
    model = learn_toxicity(docs, spark.createDataFrame([(i, toxic) for i, _, toxic in rows], LABELS))
    scores, _ = model.score(pa.array(["violet harbour and zebra", "stupid"]))
    assert scores[0] < 0.3 < scores[1]


def test_odd_rows(spark, learned):
    docs = spark.createDataFrame(
        [(1, None, "x", 1), (2, "", "x", 1), (None, "loser", "x", 1), (3, "river " * 200_000 + "moron", "x", 1), (3, "1" * 50_000, "x", 1)],
        DOCS + ", words string, score int")
    rows = score_toxicity(docs, learned).collect()
    assert [r["score"] > 0.3 for r in rows] == [False, False, True, True, False] and rows[0]["score"] == rows[1]["score"]
    assert score_toxicity(docs.limit(0), learned).count() == 0
    for labels in ([], [(1, None), (77, 1)], [(3, 1)]):
        model = learn_toxicity(docs, spark.createDataFrame(labels, LABELS))
        assert not len(model.features) and (model.score(pa.array(["moron"]))[0] < 0.3).all()
    assert Channel(learn_characters(docs.limit(0))).restore("5tone") in ("5tone", "stone")


def test_query_on_stored_documents(spark, sf001):
    scored = queries.toxicity_scores(spark, sf001)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    judged = [tuple(r) for r in scored.join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()]
    # Few labelled texts are there to learn from, so some toxic ones are missed; clean ones are left alone.
    assert sum(t == p for t, p in judged) >= 0.9 * len(judged)
    assert sum(p for t, p in judged if not t) <= 0.03 * len(judged) and any(t and p for t, p in judged)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
