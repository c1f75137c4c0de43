from functools import lru_cache

from hazewatch.llm.token_counts import UNKNOWN_BYTE, WORD_START, count_in_trie, count_tokens, vocabulary_scores

PIECES = {WORD_START: -4.0, WORD_START + "a": -2.0, "ab": -2.5, "b": -3.0, "abc": -6.0, "c": -3.5, "aab": -4.5, "a": -3.0, "é": -5.0}


def segmented(word):
    """The best segmentation by trying all of them."""

    @lru_cache(None)
    def best(rest):
        if not rest:
            return 0.0, 0
        n = len(rest[0].encode())
        options = [(best(rest[1:])[0] + n * UNKNOWN_BYTE, best(rest[1:])[1] - n)]
        options += [(best(rest[len(p):])[0] + s, best(rest[len(p):])[1] - 1) for p, s in PIECES.items() if rest.startswith(p)]
        return max(options)

    return -best(word)[1]


def test_shared_prefixes_give_the_same_counts_as_each_word_alone():
    words = {WORD_START + w for w in ("", "a", "ab", "abc", "aab", "aabc", "abcabc", "bé", "béx", "xyz", "cab", "cabé", "日本")}
    assert count_in_trie(words, PIECES) == {w: segmented(w) for w in words}


def test_documents_of_all_kinds(spark, docs):
    rows = count_tokens(docs.withColumnRenamed("n_chars", "n_tokens"), PIECES).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = (r.text or "").split()
        assert (r.n_pretokens, r.n_tokens) == (len(words), sum(segmented(WORD_START + w) for w in words))
    assert count_tokens(docs.limit(0), PIECES).count() == 0


def test_public_vocabulary_is_a_distribution():
    import math

    scores = vocabulary_scores()
    assert len(scores) > 30_000 and abs(sum(map(math.exp, scores.values())) - 1) < 1e-6
