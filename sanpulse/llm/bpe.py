"""Byte-pair encoding with a tokenization automaton.

The automaton reads tokens. Its state after a token says which tokens may come
next, and it accepts exactly the sequences that byte-pair merging makes; each
arc carries a token's bytes as its label. It is compiled merge by merge: the
gadget of merge (x, y) of rank r takes the y-arcs away from the states after x,
unless x or y is merged into something else before rank r. So a state is the
list of tokens that end the read token, each with the rank up to which it stays
open to a merge with what follows. States and arcs are tabled when first used.

A word has one accepted path, which is found from left to right by transitions
alone. Decoding emits the labels of the arcs.

Defined results for odd input: null texts count as empty and give no tokens;
strings of added tokens inside a text become those tokens, as in the
vocabulary file's own library.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.common import python_ready, read_table

# How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same rule for texts of ASCII and Latin-1 letters only, which the standard library reads faster.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
LATIN_WORDS = re.compile(rf" ?[{LATIN}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile(rf"[^\t\n\r -~{LATIN}]")
CACHED_WORDS = 800_000
LONGEST_CACHED = 40
NEVER = 1 << 60


def words_of(text: str) -> list[str]:
    return WORDS.findall(text) if NOT_LATIN.search(text) else LATIN_WORDS.findall(text)


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as the letters from code point 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Transitions between tokens, for a vocabulary file in JSON form."""

    def __init__(self, vocabulary: str) -> None:
        given = json.loads(vocabulary)
        letters = byte_of_letter()
        spelled = {token: bytes(letters[c] for c in token) for token in given["model"]["vocab"] if all(c in letters for c in token)}
        added = {token["content"]: token["id"] for token in given.get("added_tokens", [])}
        ids = {token: i for token, i in given["model"]["vocab"].items() if token not in added}
        self.id_of = {spelled[token]: i for token, i in ids.items()}
        self.label = {i: spelled[token] for token, i in ids.items()} | {i: text.encode() for text, i in added.items()}
        self.added = added
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in given["model"]["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.ends: dict[int, tuple[tuple[int, int], ...]] = {}
        self.starts: dict[int, tuple[tuple[int, int], ...]] = {}
        self.arcs: dict[int, bool] = {}
        for one in range(256):
            if bytes([one]) in self.id_of:
                i = self.id_of[bytes([one])]
                self.ends[i] = self.starts[i] = ((i, NEVER),)
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, ids[left], ids[right], ids[left + right])
        self.size_of = {i: len(label) for i, label in self.label.items()}
        self.reach: dict[bytes, int] = {}  # the longest token by its first three bytes
        for label in self.id_of:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 2))

    def _add_gadget(self, rank: int, left: int, right: int, whole: int) -> None:
        """Let `whole` stand for left and right, and close what follows `left` to `right` from this rank on."""
        if whole in self.parts:
            raise ValueError("two merges make the same token")
        reachable = left in self.ends and right in self.ends and self.may_follow(left, right)
        self.rank[left, right] = rank
        self.parts[whole] = (left, right, rank)
        if reachable:  # else merging never makes this token, and no arc carries it
            self.ends[whole] = ((whole, NEVER), *((token, min(until, rank)) for token, until in self.ends[right]))
            self.starts[whole] = ((whole, NEVER), *((token, min(until, rank)) for token, until in self.starts[left]))
        else:
            del self.id_of[self.label[whole]]

    def may_follow(self, token: int, following: int) -> bool:
        """Whether the state after `token` has an arc for `following`: no merge across the border comes before both sides are closed to it."""
        rank = self.rank
        for x, x_until in self.ends[token]:
            for y, y_until in self.starts[following]:
                r = rank.get((x, y), NEVER)
                if r < x_until and r <= y_until and r != NEVER:
                    return False
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """The labels' ids along the word's one accepted path.

        Takes the longest arc that the state allows and steps back where none
        is left. Only one path reaches each place in a word, so a place that
        led nowhere is not tried again.
        """
        id_of, arcs, reach, size_of = self.id_of, self.arcs, self.reach, self.size_of
        if word in id_of:
            return [id_of[word]]
        path: list[int] = []
        dead: set[int] = set()
        at, n, before = 0, len(word), -1
        size = min(n, reach.get(word[:3], 2))
        while at < n:
            while size:
                token = id_of.get(word[at : at + size])
                if token is not None and at + size not in dead:
                    if before < 0:
                        break
                    arc = (before << 20) | token
                    allowed = arcs.get(arc)
                    if allowed is None:
                        allowed = arcs[arc] = self.may_follow(before, token)
                    if allowed:
                        break
                size -= 1
            if size:
                path.append(token)
                at += size
                before = token
                size = min(n - at, reach.get(word[at : at + 3], 2))
            else:
                dead.add(at)
                size = size_of[path.pop()]
                at -= size
                size -= 1
                before = path[-1] if path else -1
        return path


class Codec:
    """Encodes and decodes whole texts, remembering the words that it has met."""

    def __init__(self, vocabulary: str) -> None:
        self.automaton = TokenAutomaton(vocabulary)
        self.label = {str(i): label for i, label in self.automaton.label.items()}
        self.known = _Words(self.automaton)

    def encode(self, text: str) -> str:
        """The ids as decimal numbers, joined by commas."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.automaton.arcs.clear()
        split = self.automaton.split_added
        if split is None or not split.search(text):
            return ",".join(map(self.known.__getitem__, words_of(text)))
        found: list[str] = []
        for piece in split.split(text):
            if piece in self.automaton.added:
                found.append(str(self.automaton.added[piece]))
            else:
                found.extend(map(self.known.__getitem__, words_of(piece)))
        return ",".join(found)

    def decode(self, ids: str) -> str:
        return b"".join(map(self.label.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


class _Words(dict):
    """Word to its ids as text; a missing word is encoded by the automaton. Long words hardly recur and are not kept, which bounds the memory."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> str:
        ids = ",".join(map(str, self.automaton.encode_word(word.encode("utf-8", "replace"))))
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids


_CODECS: dict[str, Codec] = {}


def codec_for(vocabulary: str) -> Codec:
    """One codec per vocabulary and Python process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(vocabulary)
    return _CODECS[key]


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; without a path, the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def with_token_ids(docs: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """The documents with the token ids of their whole texts."""
    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_for(shared.value)
        for texts in batches:
            yield texts.map(lambda text: [int(i) for i in codec.encode(text or "").split(",") if i])

    return docs.withColumn(ids, encoded("text"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of the text decoded from them."""
    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_for(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text or "")
                decoded = codec.decode(ids).encode("utf-8", "replace")
                rows.append((ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), read_vocabulary())
