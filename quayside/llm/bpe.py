"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a word the BPE encoding ends in exactly one token.  That
token is found from shorter prefixes: an automaton lists the vocabulary entries
that are suffixes of the prefix, and an entry is the last token exactly when it
is compatible with the last token of the prefix before it, that is, when no merge
would have joined bytes of both before the two tokens were made.  Following
the stored last tokens backwards yields the exact ids in time linear in the
text, however long a word is.

The vocabulary file is a ``tokenizers`` JSON file of a byte-level BPE model; it
is shipped to the executors once, as a broadcast of the file's bytes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.tables import read_table, slices

VOCABULARY = "byte_bpe_50k.json"

# White space as the Unicode standard lists it.
SPACE = r"\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The split pattern of byte-level BPE vocabularies of this kind.
WORDS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

CACHED_WORDS = 200_000
CACHED_PAIRS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, by letter.

    Printable Latin-1 characters stand for themselves; the remaining bytes, in
    ascending order, are the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """An exact byte-level BPE encoder and decoder for one vocabulary file."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or before.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("the vocabulary is not a plain byte-level BPE model")
        if before.get("add_prefix_space") or not before.get("use_regex", True) or spec.get("post_processor"):
            raise ValueError("prefix spaces, other split rules and post-processors are not supported")
        letters = byte_letters()
        as_bytes = {token: bytes(letters[c] for c in token) for token in model["vocab"] if all(c in letters for c in token)}
        self.bytes_of = {i: as_bytes.get(token, token.encode()) for token, i in model["vocab"].items()}
        self.rank = {}
        for place, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[as_bytes[left], as_bytes[right]] = place
        self.special = {}
        for added in spec.get("added_tokens", []):
            if added["single_word"] or added["lstrip"] or added["rstrip"] or added["normalized"]:
                raise ValueError("added tokens with white-space rules are not supported")
            self.special[added["content"]] = added["id"]
            self.bytes_of[added["id"]] = added["content"].encode()
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.words = regex.compile(WORDS)
        plain = {as_bytes[token]: i for token, i in model["vocab"].items() if token in as_bytes and token not in self.special}
        self.joined, self.made, self.parts = {}, {i: -1 for text, i in plain.items() if len(text) == 1}, {}
        whole, apart = set(self.made), self._apart
        for (left, right), place in self.rank.items():
            one, two, both = plain.get(left), plain.get(right), plain.get(left + right)
            if one not in self.made or two not in self.made or both is None or both in self.made:
                whole, apart = {i for i in plain.values() if self._compatible(i)}, self._compatible
                break
            self.joined[one, two], self.made[both], self.parts[both] = place, place, (one, two)
        for both, (one, two) in self.parts.items() if apart == self._apart else ():
            if one in whole and two in whole and self._apart(one, two, self.made[both]):
                whole.add(both)
        self.suffixes = ahocorasick.Automaton()
        for text, i in plain.items():
            if i in whole:
                self.suffixes.add_word(text.decode("latin-1"), (i, len(text)))
        self.suffixes.make_automaton()
        self.compatible = lru_cache(CACHED_PAIRS)(apart)
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _merge(self, text: bytes) -> list[bytes]:
        """Plain BPE of a short string: apply the earliest learned merge until none applies."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self.rank.get(pair, len(self.rank)))
            if best not in self.rank:
                break
            merged, i = [], 0
            while i < len(parts):
                if tuple(parts[i:i + 2]) == best:
                    merged.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    merged.append(parts[i])
                    i += 1
            parts = merged
        return parts

    def _compatible(self, *tokens: int) -> bool:
        """Whether tokens stay as they are side by side, for vocabularies that can make a token in several ways."""
        pair = [self.bytes_of[token] for token in tokens]
        return self._merge(b"".join(pair)) == pair

    def _apart(self, left: int, right: int, limit: int = 2**31) -> bool:
        """Whether no merge before the one at place ``limit`` joins bytes of two neighbouring tokens.

        The merges that made the two are undone, the latest first.  At each step
        the tokens that then met at the border must not have had an earlier merge.
        """
        joined, made, parts = self.joined, self.made, self.parts
        while joined.get((left, right), limit) >= limit:
            one, two = made[left], made[right]
            if one > two:
                limit, left = one, parts[left][1]
            elif two >= 0:  # of equal merges the one further left comes first
                limit, right = two + 1, parts[right][0]
            else:
                return True
        return False

    def encode_word(self, word: str) -> array:
        """Ids of one word: the last token of every prefix, then back from the end."""
        text = word.encode("utf-8")
        last = [-1] * (len(text) + 1)
        length = [0] * (len(text) + 1)
        compatible = self.compatible
        for end, (token, size) in self.suffixes.iter(text.decode("latin-1")):
            end += 1
            if not length[end]:
                start = end - size
                if not start or length[start] and compatible(last[start], token):
                    last[end], length[end] = token, size
        ids, end = [], len(text)
        while end:
            if not length[end]:
                raise ValueError(f"the vocabulary lacks a byte of {word!r}")
            ids.append(last[end])
            end -= length[end]
        return array("i", reversed(ids))

    def _cached(self, word: str) -> bytes:
        ids = self.cache.get(word)
        if ids is None:
            ids = self.older.get(word) or self.encode_word(word).tobytes()
            if len(word) <= 64:
                if len(self.cache) >= CACHED_WORDS:  # words in use come back from the older half
                    self.cache, self.older = {}, self.cache
                self.cache[word] = ids
        return ids

    def encode(self, text: str) -> array:
        """Ids of a whole text; the strings of special tokens become those tokens."""
        ids = array("i")
        for piece in self.special_pattern.split(text) if self.special_pattern else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
            else:
                known, cached = self.cache, self._cached  # ids are kept as the bytes of an array
                ids.frombytes(b"".join([known.get(w) or cached(w) for w in self.words.findall(piece)]))
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[int, ByteBpe] = {}


def _codec(vocabulary: Broadcast) -> ByteBpe:
    """The codec of a worker process, built once."""
    key = hash(vocabulary.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(vocabulary.value)
    return _loaded[key]


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file (a few MB); by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: Broadcast, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column.

    A null or empty text gets an empty array.  A column already named ``out`` is
    replaced; all others stay.
    """
    docs = docs.drop(out)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in slices(batches, text):
            ids, ends = array("i"), array("i", [0])
            for value in batch.column(text).to_pylist():
                ids.extend(codec.encode(value or ""))
                ends.append(len(ids))
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out])

    return docs.mapInArrow(work, T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, vocabulary: Broadcast, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text that each array of ids stands for; a null array gives an empty text."""
    docs = docs.drop(out)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                flat = part.column(ids).flatten().to_numpy(zero_copy_only=False).tolist()
                ends = accumulate(size or 0 for size in pa.compute.list_value_length(part.column(ids)).to_pylist())
                texts = pa.array([codec.decode(flat[a:b]) for a, b in pairwise(chain([0], ends))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, out])

    return docs.mapInArrow(work, T.StructType([*docs.schema.fields, T.StructField(out, T.StringType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and round trip, for every document."""
    vocabulary = load_vocabulary(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode(docs, vocabulary).select("doc_id", "token_ids")
    return decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
