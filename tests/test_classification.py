import numpy as np
import pytest

from cityvoice.operators import classify as clf
from cityvoice.plans import classification
from oracle import assert_matches

CASES = [
    (classification.score_complaint_text, classification.SCORE_COMPLAINT_TEXT_SQL),
    (classification.classify_new_complaints, classification.CLASSIFY_NEW_COMPLAINTS_SQL),
    (classification.label_agreement, classification.LABEL_AGREEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_classification_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches(job(spark, source), sql, source)


def test_keyword_scorer_counts_non_overlapping():
    s = clf.KeywordScorer(["aa", "b", "x"])
    got = s(["aaaab", "", None])
    assert np.array_equal(got, np.array([[1, 0, -1], [-1, -1, -1], [-1, -1, -1]], dtype=np.float32))


@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_scores_do_not_depend_on_batch_size(spark, batch_size):
    texts = [("t%d" % i, "ab" * (i % 4) + "c" * (i % 3)) for i in range(50)]
    df = spark.createDataFrame(texts, "ticket_id string, complaint string").repartition(3)
    scorer = clf.keyword_scorer(["ab", "c"])
    got = {r["ticket_id"]: list(r["logits"]) for r in clf.score_text(df, scorer, batch_size=batch_size).collect()}
    want = {t: [float(x.count("ab") - 1), float(x.count("c") - 1)] for t, x in texts}
    assert got == want


def test_classify_keeps_rows_without_labels_and_drops_unknown_names(spark):
    df = spark.createDataFrame([("1", "road and tree"), ("2", "nothing")], "ticket_id string, complaint string")
    out = {r["ticket_id"]: (r["categories"], r["categories_idx"]) for r in
           clf.classify(df, clf.keyword_scorer(["road", "tree", "zzz"]), ["road", "tree"]).collect()}
    assert out["1"] == (["road", "tree"], [0.0, 1.0])
    assert out["2"] == ([], [])
    out3 = clf.classify(df, clf.keyword_scorer(["road", "tree", "and"]), ["road", "tree"]).collect()
    assert {r["ticket_id"]: r["categories"] for r in out3}["1"] == ["road", "tree"]
    assert {r["ticket_id"]: r["categories_idx"] for r in out3}["1"] == [0.0, 1.0, 2.0]


def test_native_and_python_keyword_scores_agree(spark, sf_small):
    from cityvoice.plans.tables import read_inbox

    labels = ["ถนน", "ทางเท้า", "น้ำท่วม", "ต้นไม้"]
    rows = read_inbox(spark, sf_small).select("ticket_id", "complaint")
    scorer = clf.keyword_scorer(labels)
    python_side = clf.score_text(rows, scorer).select("ticket_id", "logits")
    native_side = rows.select("ticket_id", scorer.native_logits(rows["complaint"]).alias("logits"))
    assert python_side.exceptAll(native_side).count() == 0 and native_side.exceptAll(python_side).count() == 0


def test_predictions_attach_by_ticket(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", "y")], "ticket_id string, complaint string")
    preds = spark.createDataFrame([("a", ["road"])], "ticket_id string, categories array<string>")
    got = {r["ticket_id"]: r["categories"] for r in clf.attach_predictions(rows, preds).collect()}
    assert got == {"a": ["road"], "b": None}


def test_saved_model_scores_like_its_files(spark, sf_small):
    from cityvoice.plans import classification
    from cityvoice.plans.tables import read_table

    files = {r["file_name"]: bytes(r["content"]) for r in read_table(spark, sf_small, "category_model").collect()}
    labels = classification.labels_of(classification.export_vocabulary(classification.read_export(spark, sf_small)))
    local = clf.OnnxScorer(files["model.onnx"], files["tokenizer.json"])
    rows = classification.classify_with_pretrained_model(spark, sf_small).orderBy("ticket_id").limit(40).collect()
    assert len(rows) == 40
    for row in rows:
        logits = local([row["complaint"]])[0]
        if abs(logits).min() > 1e-3:  # no score right at the threshold
            assert row["categories"] == [labels[i] for i in range(len(labels)) if logits[i] >= 0]
