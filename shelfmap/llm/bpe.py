"""Byte-pair encoding by one dynamic program per word.

The encoding of a prefix ends in exactly one token. An automaton over the
vocabulary lists the tokens that end at each position; the right one is the one that
stays separate next to the last token of the shorter prefix. That test looks at two
tokens only: merging their text must give back the two. Following the stored last
tokens from the end of the word gives the ids, in time linear in its length.

The tokenizer is a JSON file of a BPE model with an end-of-word suffix, NFC and
lower-casing normalisation, and a split pattern; its text is sent to the executors.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.llm.tables import in_small_batches

TOKENIZER_FILE = "word_bpe_49k.json"
END = "\0"
CACHED_CHUNKS = 200_000


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Remembered(dict):
    """Results of ``make`` by argument."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        self[key] = value = self.make(key)
        return value


class WordBpe:
    """Encodes white-space separated chunks of text; remembers recent ones."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"^\s", r"^\p{White_Space}")).findall
        self.letters = byte_letters()
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.rank = dict.fromkeys(vocabulary.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merge_rank[pair], self.rank[whole], self.halves[whole] = rank, rank, pair
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            ends = token.endswith(suffix) and token != suffix
            text = token.removesuffix(suffix) if ends else token
            self.automaton.add_word(text + END * ends, (len(text), i))
        self.automaton.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        # Many chunks are a known word with other punctuation or capitals.
        self.words = Remembered(self.encode_piece)
        self.chunks = Remembered(self.encode_chunk)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the text of two neighbouring tokens encodes to just these two.

        Merges are undone from the latest to the earliest. At each step the pieces
        that touch must not have a merge that would have come first.
        """
        before = len(self.merge_rank)
        while True:
            if self.merge_rank.get((left, right), before) < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                before, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True

    def encode_piece(self, letters: str) -> bytes:
        """Ids of one word, given as byte letters."""
        size = len(letters)
        known = self.apart.get
        last: list[tuple[int, int] | None] = [None] * (size + 1)
        for at, (length, token) in self.automaton.iter(letters + END):
            end = size if at == size else at + 1
            if last[end] is not None or at == size - 1:
                continue
            if end > length:
                pair = (last[end - length][1], token)
                fits = known(pair)
                if fits is None:
                    fits = self.apart[pair] = self.stay_apart(*pair)
                if not fits:
                    continue
            last[end] = (length, token)
        ids = array("i")
        while size:
            length, token = last[size]
            ids.append(token)
            size -= length
        return ids[::-1].tobytes()

    def encode_chunk(self, chunk: bytes) -> bytes:
        ids = b""
        text = chunk.decode()
        for part in self.specials.split(text) if self.specials and "<" in text else (text,):
            if part in self.special:
                ids += array("i", [self.special[part]]).tobytes()
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part)
            # Letter by letter, as str.lower() has a rule for a sigma that ends a word.
            part = "".join([c.lower() for c in part]) if "Σ" in part else part.lower()
            for piece in self.pieces(part):
                letters = piece if piece.isascii() and piece.isprintable() else "".join([self.letters[b] for b in piece.encode()])
                ids += self.words[letters]
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, as 32-bit integers one after the other."""
        for known in (self.chunks, self.words, self.apart):
            if len(known) > CACHED_CHUNKS:
                known.clear()
        return b"".join(map(self.chunks.__getitem__, text.split()))


@lru_cache(maxsize=1)
def load(source: str) -> WordBpe:
    """The tokenizer of this worker process."""
    return WordBpe(source)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row: the token ids of its whole text.

    Null and empty texts have no ids; rows keep their ``doc_id``, repeated or null;
    other columns are left out. ``path`` names the tokenizer file on the driver.
    """
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(source.value)
        for batch in batches:
            ids = [model.encode(text.as_py() or b"") for text in batch["text"].cast(pa.binary())]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": lists})

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``text``: the tokens of ``ids`` as written in the vocabulary, one space apart."""
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        spec = json.load(file)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {x["id"]: x["content"] for x in spec["added_tokens"]}
    tokens = encoded.sparkSession.sparkContext.broadcast([names.get(i, "") for i in range(max(names) + 1)])

    @F.arrow_udf("string")
    def words(lists: pa.Array) -> pa.Array:
        found = pa.array(tokens.value, pa.string()).take(lists.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), " ")

    return encoded.withColumn("text", words("ids"))
