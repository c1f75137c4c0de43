import re

from hazewatch.llm.licenses import CONTAINMENT, NOTICES, PHRASES, creative_commons, scan_licenses, texts_of


def expected(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    near = {}
    for label, notice in ((label, one) for label, several in NOTICES.items() for one in texts_of(several)):
        n, sought = len(notice.split()), set(notice.split())
        for at in range(0, max(len(words), 1), n):
            share = len(sought & set(words[at : at + 2 * n])) / len(sought)
            named = not label.startswith("cc-") or label in creative_commons([w.encode() for w in words[at : at + 2 * n]])
            if share >= CONTAINMENT and named:
                near[label] = max(share, near.get(label, 0))
    starts, base = [i for i, _ in places], {label for _, label in places}
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(near))), 1.0 if base else max(near.values(), default=0.0))


def test_labels_against_looking_at_every_block(spark, docs):
    texts = [r.text for r in docs.collect()]
    # made-up notices: whole, shortened, spread over lines, upper-cased
    texts += ["Released under the MIT\n License. MIT license!", "x " * 50 + NOTICES["bsd"].upper(), NOTICES["mit"][: len(NOTICES["mit"]) * 2 // 3],
              " filler ".join(NOTICES["gpl"].split(" ")), NOTICES["apache"].replace(" ", "\n") * 3, "général public license, GENERAL-PUBLIC_LICENSE", "mit licenses"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = {r.doc_id: tuple(r.license) for r in scan_licenses(frame).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert any("bsd" in row[5] for row in got.values())
    assert scan_licenses(frame.limit(0)).count() == 0


# Notices made up for the test, each with the one label it must get.
COMMONS = {
    "Licensed under CC BY 4.0.": "cc-by",
    "licensed under CC-BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-ND 4.0, see below": "cc-by-nd",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
    "The Creative Commons were a place in town, licensed under no act.": "",
}


def test_each_creative_commons_notice_gets_its_own_label(spark):
    rows = [(i, f"{before}{notice}{after}") for i, notice in enumerate(COMMONS) for before, after in (("", ""), ("Some prose first. " * 9, " nd more nc prose sa." * 9))]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    for r in scan_licenses(frame).collect():
        assert r.license.labels == list(COMMONS.values())[r.doc_id], r.text
