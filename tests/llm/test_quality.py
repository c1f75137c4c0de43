import os
import re
from collections import Counter

import numpy as np

from hazewatch.llm import quality


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_of_odd_texts(spark, docs):
    texts = [r.text for r in docs.collect()] + ["a b c a b c", "a a a a", "x\nx\n\n \nx \ny", "#*$%&|<> |", "a b c", "  \x1c\x85 a"]
    code = {}
    assert [quality.text_measures(t, code) for t in texts] == [measured(t) for t in texts]


def test_scores_are_means_within_each_text():
    texts = ["abcdef", "", None, "abc", "ébcdé", "abcdef"]
    ratio = np.random.default_rng(0).standard_normal(quality.BUCKETS)
    alone = [quality.mean_scores([t], ratio)[0] for t in texts]
    assert np.allclose(quality.mean_scores(texts, ratio), alone) and alone[3] == 0 and alone[0] == alone[5] != 0
    assert len(quality.mean_scores([], ratio)) == 0


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    rows = quality.judge_quality(docs, model).join(labels.where("doc_id % 2 = 1").withColumnRenamed("quality", "good"), "doc_id")
    shares = {r.good: r.kept for r in rows.where("not quality.base_failed").groupBy("good").agg({"*": "count"}).selectExpr("good", "0.0 kept").collect()}
    for good in shares:
        some = rows.where(f"good = {good} and not quality.base_failed")
        shares[good] = some.where("quality.kept").count() / some.count()
    assert shares[1] > 0.99 and shares[0] < 0.1, shares


def test_without_labels_every_sound_document_passes(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = quality.judge_quality(docs, quality.fit_quality(docs, labels)).select("quality.*").collect()
    assert len(judged) == docs.count() and all(r.kept != r.base_failed for r in judged)
    empty = docs.limit(0)
    assert quality.judge_quality(empty, quality.fit_quality(empty, labels)).count() == 0
