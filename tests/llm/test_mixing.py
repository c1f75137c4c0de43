import re

from pyspark.sql import functions as F

from hazewatch.llm.mixing import mix_documents, mix_plan, source_targets


def shared_out(sizes, most=3.0):
    """Targets by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    left, full = float(sum(sizes.values())), set()
    while left > 1e-9 and len(full) < len(names):
        free = sum(weight[s] for s in names if s not in full)
        for s in names:
            if s not in full:
                target[s] += left * weight[s] / free
        left = 0.0
        for s in names:
            if s not in full and target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


def test_targets_by_resharing(spark):
    for sizes in ({"a": 10, "b": 500, "é": 3, "Z": 900, None: 40}, {"a": 5}, {"a": 0, "b": 7}, {"a": 1, "b": 1, "c": 1000}, {"a": 0}):
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(frame).collect()}
        want = shared_out(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want), (sizes, got, want)


def test_mix_comes_near_its_targets_and_repeats_itself(spark, docs):
    plan = mix_plan(docs.withColumnRenamed("n_chars", "size")).collect()
    assert len(plan) == docs.count()
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 3 for r in plan)
    sizes, taken, largest = {}, {}, {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r.size)
    want = shared_out(sizes)
    assert all(r.source_size == sizes[r.source] for r in plan)
    assert all(abs(taken[s] - want[s]) <= 2 * largest[s] for s in sizes), (taken, want)
    again = sorted(map(str, mix_plan(docs.withColumnRenamed("n_chars", "size").repartition(5)).collect()))
    assert again == sorted(map(str, plan))
    # columns named like those of the plan keep their values
    docs = docs.withColumns({name: F.lit("own") for name in ("size", "draw", "below", "copies", "target", "row")})
    mixed = mix_documents(docs)
    assert mixed.where(" or ".join(f"{name} != 'own'" for name in ("size", "draw", "below", "copies", "target", "row"))).count() == 0
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mix_documents(docs.limit(0)).count() == 0
