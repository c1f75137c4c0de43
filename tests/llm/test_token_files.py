import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazewatch.llm import id_coder, token_files


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, id_coder.ID_LIMIT // 64)), max_size=300), st.integers(1, 70))
def test_ids_survive_coding(ids, block_ids):
    counts, blocks = id_coder.encode(np.array(ids, np.uint32), block_ids)
    lengths = id_coder.cut(len(ids), block_ids)
    assert len(blocks) == -(-len(ids) // block_ids) and lengths.sum() == len(ids)
    assert id_coder.decode(counts, blocks, lengths).tolist() == ids


def test_blocks_are_independent_and_checked_and_learn_what_follows_what():
    rng = np.random.default_rng(5)
    phrases = [rng.zipf(1.3, 30) % 5000 for _ in range(20)]  # made up for the test
    ids = np.concatenate([phrases[i] for i in rng.integers(0, 20, 400)]).astype(np.uint32)
    counts, blocks = id_coder.encode(ids, 2000)
    lengths = id_coder.cut(len(ids), 2000)
    assert id_coder.decode(counts, blocks[2:4], lengths[2:4]).tolist() == ids[lengths[:2].sum():lengths[:4].sum()].tolist()
    share = counts[counts > 0] / len(ids)
    entropy = -(share * np.log2(share)).sum()  # what counting the ids alone could reach
    assert 8 * sum(map(len, blocks)) < len(ids) * entropy
    with pytest.raises(id_coder.DamagedBlock):
        id_coder.decode(counts, [blocks[0][:-1] + bytes([blocks[0][-1] ^ 1])], lengths[:1])


def test_files_give_back_every_document_in_order(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_BYTES", 40_000)
    folder = token_files.new_folder(docs)
    files = token_files.write_token_files(docs.withColumn("start", F.lit("x")), folder, token_files.tokenizer_file())
    assert files.count() > 1
    read = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    expected = sorted((r.doc_id is not None, r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
                      for r in docs.collect() if r.doc_id is not None)
    assert [r.doc_id for r in read] == [None, *(doc_id for _, doc_id, _ in expected)]
    found = [(True, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read[1:]]
    assert sorted(found) == expected
    at = 0
    for r in read:
        assert (r.start, 4 * r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens


PLAIN = st.text(st.sampled_from("abstrelvmdABT'',.!-<|>~059éÉßÿÀ×÷ \n"), max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(PLAIN, st.text(max_size=12)), max_size=5))
def test_words_cut_into_parts_have_the_ids_of_the_tokenizer(texts):
    words = token_files.word_tokens(token_files.tokenizer_file())
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_need_only_the_merges(monkeypatch):
    text = "Naïve readers' notes: it's 42,5 <|endoftext|> ÉTÉ"
    words = token_files.WordTokens(token_files.tokenizer_file())
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(words, "tokenizer", None)
    assert np.frombuffer(words.encode(text), "<u4").tolist() == expected
    assert "readers" in words and "notes" in words  # parts are remembered for other words


def test_odd_texts_and_no_documents(spark):
    texts = ["a!\x1c!b", "x" * 3000, "İstanbul ΣΑΣ é ́x", "it's <|endoftext|> 'S", " \x85 ", "12 ½\x0b\x0c三"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    tokenizer.encode_special_tokens = True
    for docs in (rows, rows.limit(0)):
        folder = token_files.new_folder(docs)
        read = token_files.read_token_files(token_files.write_token_files(docs, folder, token_files.tokenizer_file()), folder)
        found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read.collect()}
        assert found == {r.doc_id: [*tokenizer.encode(r.text, add_special_tokens=False).ids, 1] for r in docs.collect()}


def test_words_of_letters_alone_are_not_searched_for_parts(monkeypatch):
    text = "Readers naïve ÉTÉ"
    words = token_files.WordTokens(token_files.tokenizer_file())
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(token_files, "_PARTS", None)
    assert np.frombuffer(words.encode(text), "<u4").tolist() == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(PLAIN, st.text(max_size=12)), max_size=8))
def test_a_column_of_texts_has_the_ids_of_the_tokenizer(texts):
    words = token_files.word_tokens(token_files.tokenizer_file())
    n_tokens, ids = words.encode_all(pa.array(texts, pa.string()))
    expected = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert n_tokens.tolist() == [len(one) for one in expected]
    assert ids.tolist() == [one for text in expected for one in text]


def test_plain_words_of_a_column_are_tokenized_together(monkeypatch):
    words = token_files.WordTokens(token_files.tokenizer_file())
    texts = ["Naïve readers' notes: it's 42,5 <|endoftext|>", "", "unheardofwords " * 50]
    expected = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    words.encode_all(pa.array(["x"]))  # reads the vocabulary
    monkeypatch.setattr(words, "tokenizer", None)
    monkeypatch.setattr(words, "merges", None)  # which take one word at a time
    assert words.encode_all(pa.array(texts))[1].tolist() == [one for text in expected for one in text]


def test_files_end_with_the_document_that_fills_them(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 10)
    docs = spark.createDataFrame([(i, "word " * n) for i, n in enumerate([3, 4, 2, 30, 0, 9, 1])], "doc_id long, text string")
    folder = token_files.new_folder(docs)
    files = token_files.write_token_files(docs, folder, token_files.tokenizer_file())
    assert [(r.n_docs, r.n_tokens) for r in files.orderBy("part", "number").collect()] == [(3, 12), (1, 31), (2, 11), (1, 2)]
    read = token_files.read_token_files(files, folder).orderBy("doc_id").collect()
    assert [(r.start, r.n_tokens) for r in read] == [(0, 4), (4, 5), (9, 3), (12, 31), (43, 1), (44, 10), (54, 2)]


def test_texts_are_taken_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_BYTES", 5)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4, 5], "text": ["abc", "de", "f", "ghijklmn", ""]})
    assert [part.column(0).to_pylist() for part in token_files._slices(batch)] == [[1, 2], [3, 4], [5]]
