"""Store tokenized documents in compressed binary files, and read them back.

A file holds, in this order: ``MAGIC``, the length of its head (8 bytes), the
head, and the coded blocks of ids (see ``id_coder``). The head is an Arrow stream
with one row: the documents' ids and token counts, how often each token id
occurs, and the size in bytes and length in ids of every block, all compressed.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hazewatch.llm import id_coder
from hazewatch.llm.tables import shared_dir, stored
from hazewatch.sources.files import arrow_uri

MAGIC = b"TOKENS01"

#: Ids in a block. Short blocks learn less, but more of them are coded side by side.
BLOCK_IDS = 1024

#: A task begins a new file after so many ids, which bounds its memory.
FILE_IDS = 1 << 22

#: Text that one task writes, about.
TASK_BYTES = 64 << 20

#: Text of which every different word is tokenized once, about.
BATCH_BYTES = 8 << 20

#: Distinct words whose ids a Python worker remembers, from task to task.
REMEMBERED_WORDS = 1_000_000

#: Characters that Python takes for white space and the tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

#: Words of these characters are lower-cased and cut here; for them Python and the tokenizer agree on letters and cases.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")

#: The tokenizer's own pattern for the parts of a word, for plain lower-case characters.
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

#: The same for many words, each of which ends with a line break.
_PARTS_OF_LINES = re.compile("(?:'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\n]+)\n?")


class WordTokens(dict):
    """Token ids of texts, for a vocabulary of lower-case words without white space.

    ``encode_all`` takes many texts and looks at each different word of them once, all plain
    words together. ``encode`` takes one text, and remembers ids by word.

    A plain word is cut into its parts, which are remembered too, so only a part that
    is new goes to the tokenizer's merges. Its rules for all of Unicode take
    longer than those; they are left for other words.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merges = self.tokenizer.model
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spelled(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.packed = [struct.pack("<I", one) for one in range(1 + max(self.tokenizer.get_vocab().values()))]
        self.older = {}

    def __missing__(self, word: str) -> bytes:
        if 2 * len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)  # words that are used again come back from here
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self._tokenize(word)
        self[word] = found
        return found

    def _tokenize(self, word: str) -> bytes:
        plain_ascii = word.isascii() and word.isprintable()  # a quicker way to tell most plain words
        if plain_ascii or _PLAIN.fullmatch(word):
            lower = word.lower()
            if not lower.isalpha():  # letters alone are one part
                parts = _PARTS.findall(lower)
                if len(parts) > 1:
                    return b"".join([self[part] for part in parts])
            tokens = self.merges.tokenize(lower if plain_ascii else lower.translate(self.spelling))
            return b"".join([self.packed[token.id] for token in tokens])
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return b"".join([self.packed[one] for one in ids])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if text.isascii():
            text = text.lower()  # as the tokenizer does; other letters are left to it
        return b"".join(map(self.__getitem__, [text] if any(one in text for one in _SEPARATORS) else text.split()))

    @functools.cached_property
    def _merges_of_lines(self):
        """The vocabulary's merges for many parts at once, by ``tiktoken``.

        Where the vocabulary marks the end of a part, the text has a space, or a line
        break if the word ends too. A token is twice its id, plus one at the end of a word.
        Ids follow the order of the merges, and those of single letters come first.
        """
        import tiktoken
        from tokenizers.pre_tokenizers import ByteLevel

        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        plain = "".join(map(chr, range(0x100)))
        letters = dict(zip(spelled(plain)[0][0], plain.encode()))  # the bytes of plain words, by their letters in the vocabulary
        end = self.merges.end_of_word_suffix
        tokens = {}
        for token, one in self.tokenizer.get_vocab(with_added_tokens=False).items():
            spelling = token.removesuffix(end)
            if letters.keys() >= set(spelling):
                spelling = bytes(map(letters.get, spelling))
                if token.endswith(end):
                    tokens[spelling + b" "], tokens[spelling + b"\n"] = 2 * one, 2 * one + 1
                else:
                    tokens[spelling] = 2 * one
        return tiktoken.Encoding("parts", pat_str=r"[^ \n]+[ \n]", mergeable_ranks=tokens, special_tokens={})

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of different words, as ``encode`` gives them."""
        plain = pc.match_substring_regex(words, f"^{_PLAIN.pattern}$")
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], pc.if_else(plain, words, "-")), "\n")[0].as_py() + "\n"
        tokens = self._merges_of_lines.encode_to_numpy(" ".join(_PARTS_OF_LINES.findall(lines.lower())), disallowed_special=())
        ends = np.concatenate(([0], 4 * (1 + np.flatnonzero(tokens & 1))))
        found = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(tokens >> 1)])
        others = pc.invert(plain)
        return pc.replace_with_mask(found, others, pa.array(map(self.encode, words.filter(others).to_pylist()), pa.large_binary()))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of ``texts`` has, and the ids of all; every different word is tokenized once."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        found = self._encode_words(coded.dictionary).take(coded.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) // 4
        return np.diff(ends[words.offsets.to_numpy()]), np.frombuffer(found.buffers()[2], "<u4", ends[-1])


@functools.cache
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One memory of words for all tasks of a Python worker."""
    return WordTokens(tokenizer_file)


def tokenizer_file(folder: str | None = None) -> str:
    """The public vocabulary of lower-case words; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def file_bytes(doc_ids: pa.Array, n_tokens: np.ndarray, ids: np.ndarray) -> bytes:
    """One file with the documents ``doc_ids``, whose ``n_tokens`` ids each follow each other in ``ids``."""
    counts, blocks = id_coder.encode(ids, BLOCK_IDS)
    block_bytes = pa.array([len(block) for block in blocks], pa.int64())
    columns = {"doc_ids": doc_ids, "n_tokens": pa.array(n_tokens), "counts": pa.array(counts), "block_bytes": block_bytes}
    head = pa.RecordBatch.from_pydict(
        {name: pa.ListArray.from_arrays([0, len(values)], values) for name, values in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, head.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(head)
    packed = sink.getvalue().to_pybytes()
    return b"".join([MAGIC, len(packed).to_bytes(8, "little"), packed, *blocks])


def parse_file(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The documents' ids, their token counts and all token ids of a file; raises where a block is damaged."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    begin = 16 + int.from_bytes(content[8:16], "little")
    head = pa.ipc.open_stream(content[16:begin]).read_next_batch()
    column = {name: head.column(name)[0].values for name in head.schema.names}
    n_tokens = column["n_tokens"].to_numpy()
    ends = begin + np.concatenate(([0], np.cumsum(column["block_bytes"].to_numpy())))
    blocks = [content[a:b] for a, b in zip(ends, ends[1:])]
    lengths = id_coder.cut(int(n_tokens.sum()), BLOCK_IDS)
    return column["doc_ids"], n_tokens, id_coder.decode(column["counts"].to_numpy(), blocks, lengths)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts that end with the text that fills ``BATCH_BYTES``."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = min(len(ends), 1 + int(np.searchsorted(ends, before + BATCH_BYTES)))
        yield batch.slice(at, stop - at)
        at = stop


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and write them to files in ``folder``, in order of ``doc_id``.

    Returns the list of files in that order of ``part`` and ``number``: ``file``
    (its name), ``n_docs``, ``n_tokens`` and ``n_bytes``. Every document ends with
    ``end_id``. A NULL text is empty, documents without an id come first, rows
    with equal ids are ordered by a hash of their text, and other columns are ignored.

    Only listed files count: a task that runs twice leaves unlisted ones behind
    and breaks nothing. ``folder`` must be open to all executors.
    """
    uri = arrow_uri(docs.sparkSession, folder)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    dealt = rows.repartitionByRange(max(1, -(-size // TASK_BYTES)), *order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)
        filesystem, base = arrow_fs.FileSystem.from_uri(uri)
        filesystem.create_dir(base, recursive=True)
        part, number = TaskContext.get().partitionId(), 0
        waiting, n_waiting = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal waiting, n_waiting, number
            doc_ids, n_tokens, ids = zip(*waiting)
            n_tokens = np.concatenate(n_tokens)
            content = file_bytes(pa.concat_arrays(doc_ids), n_tokens, np.concatenate(ids))
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            with filesystem.open_output_stream(f"{base.rstrip('/')}/{name}") as out:
                out.write(content)
            row = {"part": [part], "number": [number], "file": [name], "n_docs": [len(n_tokens)],
                   "n_tokens": [n_waiting], "n_bytes": [len(content)]}
            waiting, n_waiting, number = [], 0, number + 1
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for some in _slices(batch):
                n_tokens, ids = words.encode_all(some.column(1))
                ids = np.insert(ids, np.cumsum(n_tokens), end_id)
                ends = np.cumsum(n_tokens + 1)
                at = first = 0
                while at < len(ends):  # a file ends with the document that fills it
                    stop = min(len(ends), 1 + int(np.searchsorted(ends, first + FILE_IDS - n_waiting)))
                    last = int(ends[stop - 1])
                    waiting.append((some.column(0)[at:stop], n_tokens[at:stop] + 1, ids[first:last]))
                    n_waiting += last - first
                    at, first = stop, last
                    if n_waiting >= FILE_IDS:
                        yield flush()
        if waiting:
            yield flush()

    listing = dealt.mapInArrow(write, "part long, number long, file string, n_docs long, n_tokens long, n_bytes long")
    return stored(listing, "token-files")


def read_token_files(files: DataFrame, folder: str, doc_type=LongType()) -> DataFrame:
    """Read the files that ``write_token_files`` listed: one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (binary, little-endian 32-bit integers). No files give no rows;
    a damaged block raises ``DamagedBlock``.
    """
    uri = arrow_uri(files.sparkSession, folder)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one short row a file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    dealt = stored(placed, "token-file-starts").repartition(max(1, files.count()), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with filesystem.open_input_file(f"{base.rstrip('/')}/{name}") as source:
                    doc_ids, n_tokens, ids = parse_file(source.read())
                ends = np.cumsum(n_tokens)
                starts = ends - n_tokens
                for at in range(0, len(n_tokens), 1000):
                    some = slice(at, at + 1000)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": doc_ids[some], "start": first + starts[some], "n_tokens": n_tokens[some],
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts[some], ends[some])], pa.binary()),
                    })

    schema = StructType([StructField("doc_id", doc_type)]).add("start", "long").add("n_tokens", "long").add("ids", "binary")
    return dealt.mapInArrow(read, schema)


def new_folder(docs: DataFrame) -> str:
    """A new folder for token files on storage that all executors share."""
    return f"{shared_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
