"""Byte-pair encoding with a deterministic automaton over tokens, and decoding.

The automaton reads tokens: after a token it allows exactly those next tokens
that can stand there in a finished encoding. It starts with the single
characters, each allowed after each. Every merge, in order of priority, then
adds one gadget: the pair itself becomes impossible, and the merged token is
reached wherever its first part was and continues wherever its second part did.

Words are encoded many at a time by looking up transitions in tables. A tree of all
tokens finds those that start at each character; the automaton then decides which of them
continue the encoding so far. Each place in a word is reached by exactly one encoding, so
nothing is merged and no way is tried twice. The labels along the path are the encoding.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.common import slices

# Marks the end of a word; it is part of the last character's symbol.
END = "\0"
# Characters in the tables: 256 bytes, the end of a word, and one that is never found.
END_CODE, NO_CODE, CODES = 256, 257, 258
# Small runs of text, as finding all tokens in new words takes a hundred times their size.
RUN_BYTES = 400_000
# Bytes for pieces of text whose encoding a task remembers, with what an entry takes by itself; emptied when full.
REMEMBERED = 40_000_000
ENTRY = 150
# The words of a text and the blanks between its pieces; all else is dropped.
WORDS_AND_BLANKS = regex.compile(r" |'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACES = regex.compile(r"\p{White_Space}+")


def byte_letters() -> str:
    """The letter that stands for each byte: printable ones for themselves, others from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


class Lookup:
    """A table from whole numbers to whole numbers that answers for many at a time; -1 for unknown ones."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.shift = np.uint64(64 - int(np.ceil(np.log2(len(keys) * 3 + 2))))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.full(len(self.keys), -1, np.int32)
        place = self._place(keys)
        while len(keys):  # A key goes to the first free place from its own on.
            first = np.unique(place, return_index=True)[1]
            first = first[self.keys[place[first]] < 0]
            self.keys[place[first]], self.values[place[first]] = keys[first], values[first]
            keys, values, place = (np.delete(x, first) for x in (keys, values, place))
            place = (place + 1) % len(self.keys)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = self._place(keys)
        held = self.keys[place]
        found = np.where(held == keys, self.values[place], -1)
        on = np.flatnonzero((held != keys) & (held >= 0))
        while len(on):
            place[on] = (place[on] + 1) % len(self.keys)
            held = self.keys[place[on]]
            found[on] = np.where(held == keys[on], self.values[place[on]], -1)
            on = on[(held != keys[on]) & (held >= 0)]
        return found


class TokenAutomaton:
    """Compiled merges: ``allowed`` holds one bit for every pair of a token and the token before it."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = "</w>") -> None:
        def inner(token: str) -> str:
            return token[:-len(suffix)] + END if token.endswith(suffix) and token != suffix else token

        names = {inner(t): t for t in vocab}
        made = [(inner(a), inner(b)) for a, b in merges]
        joined = {a + b for a, b in made}
        order = [t for t in names if t not in joined] + list(dict.fromkeys(a + b for a, b in made))
        number = {t: i for i, t in enumerate(order)}
        # Only tokens inside a word have a next one; each has a place among the bits of a column.
        bit = {t: i for i, t in enumerate(t for t in order if not t.endswith(END))}
        allowed = np.zeros((len(order), len(bit) // 8 + 1), np.uint8)
        base = len(names) - len(joined)
        allowed[:base] = 255
        known = set(order[:base])
        for a, b in made:
            ab = a + b
            if ab in known:
                continue
            known.add(ab)
            new, end = number[ab], ab.endswith(END)
            if not end:  # continues wherever b did
                here, there = divmod(bit[ab], 8), divmod(bit[b], 8)
                column = (allowed[:new, there[0]] >> there[1]) & 1
                allowed[:new, here[0]] &= 255 ^ (1 << here[1])
                allowed[:new, here[0]] |= column << here[1]
            byte, place = divmod(bit[a], 8)
            if allowed[number[b], byte] >> place & 1:
                allowed[number[b], byte] &= 255 ^ (1 << place)  # the pair itself is gone
                allowed[new] = allowed[number[a]]  # reached wherever a was
            else:  # an earlier merge always parts this pair, so the token never comes up
                allowed[new] = 0
                del number[ab]
        # Many tokens can follow the same ones; their columns are kept once.
        columns, which = np.unique(allowed.view(f"V{allowed.shape[1]}").ravel(), return_inverse=True)
        self.allowed = np.frombuffer(columns.tobytes(), np.uint8)
        self.column = which.ravel().astype(np.int64) * allowed.shape[1]
        # The bit after the last token's stays set in every column: it stands for the start of a word.
        self.place = np.array([bit.get(t, 0) for t in order] + [len(bit)], np.int64)
        self.start = len(order)
        self.ids = np.array([vocab[names[t]] for t in order], np.int32)
        self.length = np.array([len(t) for t in order], np.int64)

        # The tree of all tokens: nodes are their beginnings, steps lead on by one character.
        code = {letter: i for i, letter in enumerate(byte_letters())} | {END: END_CODE}
        nodes, steps = {"": 0}, {}
        for token in number:
            for i in range(1, len(token) + 1):
                if token[:i] not in nodes:
                    nodes[token[:i]] = len(nodes)
                    steps[nodes[token[:i - 1]] * CODES + code[token[i - 1]]] = nodes[token[:i]]
        self.step = Lookup(np.array(list(steps), np.int64), np.array(list(steps.values()), np.int32))
        self.token = np.full(len(nodes), -1, np.int64)
        self.token[[nodes[t] for t in number]] = list(number.values())

    def encode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where those of each word end.

        ``words`` are bytes in UTF-8, with a line break after each word and none inside.
        """
        last = np.flatnonzero(words == 10)
        sizes = np.diff(last, prepend=-1)
        first = last - sizes + 1
        codes = np.append(words.astype(np.int64), NO_CODE)
        codes[last] = END_CODE

        # All tokens that start at each character.
        at = np.delete(np.arange(len(codes) - 1), last)
        node, width, found = np.zeros(len(at), np.int64), 0, []
        while len(at):
            node = self.step(node * CODES + codes[at + width])
            at, node, width = at[node >= 0], node[node >= 0], width + 1
            whole = self.token[node]
            found.append(np.stack([at, np.full(len(at), width), whole])[:, whole >= 0])
        start, size, token = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)

        # From left to right, the one token that ends at each place and continues what ends before it.
        distance = start - np.repeat(first, sizes)[start]
        order = np.argsort(distance, kind="stable")
        start, size, token = start[order], size[order], token[order]
        ending = np.full(len(codes), -1)
        turns = np.cumsum(np.bincount(distance))
        for turn, (low, high) in enumerate(zip([0, *turns[:-1]], turns)):
            s, t = start[low:high], token[low:high]
            before = ending[s - 1] if turn else np.full(len(s), self.start)
            place = self.place[before]
            fits = (before >= 0) & (self.allowed[self.column[t] + (place >> 3)] >> (place & 7) & 1 == 1)
            ending[(s + size[low:high] - 1)[fits]] = t[fits]

        # Back from the end of each word.
        chosen = np.zeros(len(codes), bool)
        here, begin = last, first
        while len(here):
            chosen[here] = True
            here = here - self.length[ending[here]]
            here, begin = here[here >= begin], begin[here >= begin]
        return self.ids[ending[chosen]], np.cumsum(chosen)[last]


class Tokenizer:
    """A tokenizer file with word-end merges over byte letters, lower case and dropped white space."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        names = map(regex.escape, sorted(self.special, key=len, reverse=True))
        self.special_names = regex.compile(f"({'|'.join(names)})") if self.special else None
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def label_list(self) -> list[str | None]:
        """The label of every id, by id."""
        return [self.labels.get(i) for i in range(max(self.labels) + 1)]

    def _pieces(self, text: str) -> list[bytes]:
        """The text between blanks, ready to encode; names of special tokens stay pieces of their own."""
        out: list[bytes] = []
        for part in self.special_names.split(text) if self.special_names else [text]:
            if part in self.special:
                out.append(b" " + part.encode())  # No other piece holds a blank.
                continue
            if not part.isascii():
                part = SPACES.sub(" ", unicodedata.normalize("NFC", part)).replace("Σ", "σ")
            # Bytes are split at the six ASCII white-space characters only, and no word holds one.
            out += part.lower().encode("utf-8").split()
        return out

    def _learn(self, pieces: set[bytes]) -> None:
        """Encodes pieces and remembers them."""
        special = {b" " + name.encode(): np.int32(i).tobytes() for name, i in self.special.items()}
        new = {p: special[p] for p in pieces & special.keys()}
        plain = list(pieces - special.keys())
        if plain:
            lines = "\n".join(WORDS_AND_BLANKS.findall(b" ".join(plain).decode("utf-8"))) + "\n"
            data = np.frombuffer(lines.encode("utf-8"), np.uint8)
            blanks = np.flatnonzero(data == 32)
            ids, ends = self.automaton.encode(np.delete(data, [blanks, blanks + 1]))
            breaks = np.setdiff1d(np.flatnonzero(data == 10), blanks + 1, assume_unique=True)
            words = np.searchsorted(breaks, np.append(blanks, len(data)))
            ends, packed = 4 * np.append(0, ends)[words], ids.tobytes()
            new |= {p: packed[a:b] for p, a, b in zip(plain, [0, *ends.tolist()], ends.tolist())}
        self.known |= new
        self.held += sum(map(len, new.keys())) + sum(map(len, new.values())) + ENTRY * len(new)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text; names of special tokens in it become these tokens."""
        pieces = [self._pieces(t) for t in texts]
        different = set().union(*pieces)
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        self._learn(different - self.known.keys())
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, own)), np.int32) for own in pieces]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Compiles a tokenizer file once; jobs broadcast the result, whose size the vocabulary bounds."""
    return Tokenizer(path)


def _encoded(tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, ids`` from batches of ``key, text``."""
    for batch in slices(batches, "text", RUN_BYTES):
        rows = tokenizer.encode([t or "" for t in batch.column("text").to_pylist()])
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))
        yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "ids": ids})


def _decoded(labels: pa.Array, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, ids, decoded`` from batches of ``key, ids``: the labels of the ids, joined by blanks."""
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            key, ids = (batch.column(c).slice(i, 256) for c in ("key", "ids"))
            ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()]).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), labels.take(pc.list_flatten(ids))), " ")
            yield pa.RecordBatch.from_pydict({"key": key, "ids": ids, "decoded": texts})


def encode(df: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) for every row; null texts count as empty and get no ids."""
    shared = df.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(
        lambda batches: _encoded(shared.value, batches),
        f"key {df.schema[key].dataType.simpleString()}, ids array<int>").withColumnRenamed("key", key)


def decode(df: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``decoded`` for every row of encoded texts; null ids count as none.

    The labels of the ids are joined by blanks, as the file names no other way to decode.
    """
    shared = df.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path).label_list())
    rows = df.select(F.col(key).alias("key"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(
        lambda batches: _decoded(pa.array(shared.value, pa.string()), batches),
        f"key {df.schema[key].dataType.simpleString()}, ids array<int>, decoded string").withColumnRenamed("key", key)


def encode_and_decode(df: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The result of :func:`encode` and then :func:`decode`, both in one pass through Python."""
    shared = df.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        return _decoded(pa.array(tokenizer.label_list(), pa.string()), _encoded(tokenizer, batches))

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(
        run, f"key {df.schema[key].dataType.simpleString()}, ids array<int>, decoded string").withColumnRenamed("key", key)
