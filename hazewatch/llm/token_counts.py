"""Count the tokens of a unigram tokenizer without tokenizing any word twice."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"

#: Score of a byte that no piece covers; lower than any piece.
UNKNOWN_BYTE = -30.0


def vocabulary_scores(model_file: str | None = None) -> dict[str, float]:
    """Pieces of a public SentencePiece vocabulary with unigram log-probabilities.

    Its pieces stand in order of frequency, so the piece of rank r gets the
    probability of Zipf's law, proportional to 1 / (r + 1). The file defaults
    to ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in sorted(ids, key=lambda i: (-model.get_score(i), i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


def count_in_trie(words: set[str], pieces: Mapping[str, float]) -> dict[str, int]:
    """Number of tokens in the most probable segmentation of each word; of equals, the shortest.

    Sorted, the words are the leaves of a trie in depth-first order. ``best``
    holds the forward score and the token count of every prefix on the path to
    the current leaf; the next word keeps the entries of the prefix that it
    shares and computes only the rest.
    """
    longest = max(map(len, pieces), default=1)
    best: list[tuple[float, int]] = [(0.0, 0)]
    counts, last = {}, ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, last):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, least = best[end - 1][0] + n_bytes * UNKNOWN_BYTE, best[end - 1][1] + n_bytes
            for start in range(max(0, end - longest), end):
                score = pieces.get(word[start:end])
                if score is not None:
                    before, n = best[start]
                    if before + score > top or (before + score == top and n + 1 < least):
                        top, least = before + score, n + 1
            best.append((top, least))
        counts[word] = best[-1][1]
        last = word
    return counts


def count_tokens(docs: DataFrame, pieces: Mapping[str, float], text: str = "text") -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens``: white-space separated words of each whole text, and their tokens.

    A batch's distinct words are counted once, whatever the number of texts
    that hold them; memory is bounded by the batch. A NULL or empty text has 0
    of both. Columns of ``docs`` with these names are replaced.
    """
    vocabulary = dict(pieces)

    @F.pandas_udf("n_pretokens long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words = [(one or "").split() for one in texts]
            counts = count_in_trie({WORD_START + word for word in set().union(*words)}, vocabulary)
            tokens = [sum(counts[WORD_START + word] for word in one) for one in words]
            yield pd.DataFrame({"n_pretokens": list(map(len, words)), "n_tokens": tokens}, dtype="int64")

    return docs.withColumn("_counts", count(F.col(text))).withColumns(
        {"n_pretokens": F.col("_counts.n_pretokens"), "n_tokens": F.col("_counts.n_tokens")}
    ).drop("_counts")
