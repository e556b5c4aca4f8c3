"""Packing tokenised documents into as few training sequences of fixed length as possible.

Documents longer than a sequence are cut into full pieces and a rest. Which lengths share a sequence is decided on the
histogram of piece lengths alone, whose size is bounded by the sequence length: a configuration linear program is
solved by multiplicative weights, with a knapsack as its pricing step, and rounded down; the pieces that rounding
leaves then fill the gaps best fit first, longest pieces first. The result is a short list of runs of equal sequences,
and every piece finds its place in them by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import slices, staged, table
from kpiforge.llm.running import with_total_before

BYTES_AT_ONCE = 1_000_000
MAX_CACHED_WORDS = 500_000
#: Words tokenised as one text, such texts at a time, and the control character between them, which is a token of its own.
WORDS_PER_CALL, GROUPS_AT_ONCE, MARK = 100, 50, b"\x01"
PUNCTUATION = string.punctuation.encode()
#: The bytes of the letters up to ÿ in UTF-8. Of the characters made of such bytes alone, all are letters.
LATIN_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº").encode()
END_ID = 1
#: The linear program sees lengths in this many steps per sequence, rounded up.
STEPS = 256


def _word_ids(words: list[bytes], tokenizer, mark_id: int) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its token ids. Words are tokenised many at a time with a mark between them, since every call costs more
    than a word does; those that hold the mark themselves come on their own."""
    plain = [w for w in words if MARK not in w]
    groups = [plain[k : k + WORDS_PER_CALL] for k in range(0, len(plain), WORDS_PER_CALL)]
    groups += [[w] for w in words if MARK in w]
    for some in (groups[k : k + GROUPS_AT_ONCE] for k in range(0, len(groups), GROUPS_AT_ONCE)):
        texts = [(b" " + MARK + b" ").join(group).decode() for group in some]
        for group, found in zip(some, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array([*found.ids, mark_id], "<u4")
            ends = np.flatnonzero(ids == mark_id).tolist() if len(group) > 1 or MARK not in group[0] else [len(ids) - 1]
            data = ids.tobytes()
            yield from zip(group, (data[4 * a : 4 * b] for a, b in zip([0, *(end + 1 for end in ends)], ends)))


class _Words(dict):
    """The token ids of words, tokenised many at a time. The first words met, up to a bound, are remembered.

    A word that is looked up and not known gets an empty place, which ``learn`` fills. Most new words are known ones in
    other case or with other punctuation behind them. If the tokeniser ignores case and always parts letters from
    punctuation, the two are looked up on their own. Letters end in the only token that can end a word, so no mark is
    needed between them.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        (self.mark_id,) = ids(MARK.decode())
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.parted = self.ends[ids("a!")].tolist() == [True, True] and ids("A") == ids("a")
        self.new: dict[bytes, bytearray] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def __missing__(self, word: bytes) -> bytearray:
        self[word] = self.new[word] = place = bytearray()
        return place

    def _letters(self, words: list[bytes]) -> Iterator[bytes]:
        """The token ids of each word of letters."""
        groups = [words[k : k + WORDS_PER_CALL] for k in range(0, len(words), WORDS_PER_CALL)]
        for some in (groups[k : k + GROUPS_AT_ONCE] for k in range(0, len(groups), GROUPS_AT_ONCE)):
            texts = [b" ".join(group).decode() for group in some]
            for group, found in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(found.ids, "<u4")
                ends, data = (np.flatnonzero(self.ends[ids]) + 1).tolist(), ids.tobytes()
                yield from (data[4 * a : 4 * b] for _, a, b in zip(group, [0, *ends[:-1]], ends, strict=True))

    def learn(self) -> None:
        """Fill the places of all new words."""
        new, whole, cut = self.new, [], []
        for word in new:
            first = word.rstrip(PUNCTUATION)
            if self.parted and first and not first.translate(None, LATIN_LETTERS):
                cut.append((word, first.lower(), word[len(first) :]))
            else:
                whole.append(word)
        letters = list({first for _, first, _ in cut}.difference(self.parts))
        behind = list({rest for _, _, rest in cut}.difference(self.parts))
        self.parts.update(zip(letters, self._letters(letters)))
        self.parts.update(_word_ids(behind, self.tokenizer, self.mark_id))
        for word, first, rest in cut:
            new[word][:] = self.parts[first] + self.parts[rest]
        for word, ids in _word_ids(whole, self.tokenizer, self.mark_id):
            new[word][:] = ids
        self.new = {}
        for known, added in ((self.parts, (*letters, *behind)), (self, new)):
            if len(known) > MAX_CACHED_WORDS:
                for word in added:
                    del known[word]


#: A worker process keeps the words for its next tasks.
_words = cache(_Words)


def token_ids(texts: Iterator[list[str]], tokenizer_file: str) -> Iterator[list[np.ndarray]]:
    """The token ids of each text of each list. White space always separates tokens, so every distinct word is
    tokenised once per list, and the first ones met, up to a bound, are remembered."""
    words = _words(tokenizer_file)
    for part in texts:
        found = [[*map(words.__getitem__, t.encode("utf-8", "replace").split())] for t in part]
        words.learn()
        yield [np.frombuffer(b"".join(ids), "<u4") for ids in found]


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, length: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each piece of at most ``length`` tokens. A document is its token
    ids and an end id; a null text is empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            parts = list(slices([len(t) for t in texts], BYTES_AT_ONCE))
            for part, ids in zip(parts, token_ids((texts[p] for p in parts), tokenizer_file)):
                rows = []
                for doc_id, doc in zip(batch["doc_id"].iloc[part], ids):
                    doc = np.append(doc, np.uint32(END_ID)).astype("<u4")
                    for k, start in enumerate(range(0, len(doc), length)):
                        piece = doc[start : start + length]
                        rows.append((doc_id, k, start, len(piece), zlib.crc32(piece.tobytes())))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_configuration(prices: np.ndarray, sizes: np.ndarray, most: np.ndarray, room: int) -> np.ndarray:
    """The multiset of sizes with the highest total price that fits into ``room``: a knapsack over all rooms."""
    value = np.zeros(room + 1)
    choice = np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(sizes, r, side="right")
        if fits:
            gain = value[r - sizes[:fits]] + prices[:fits]
            k = int(gain.argmax())
            value[r], choice[r] = gain[k], k
    config = np.zeros(len(sizes), np.int64)
    while room > 0 and choice[room] >= 0:
        config[choice[room]] += 1
        room -= sizes[choice[room]]
    return np.minimum(config, most)


def solve_configurations(sizes: np.ndarray, counts: np.ndarray, room: int, rounds: int = 400) -> list[tuple[np.ndarray, int]]:
    """Configurations of sizes and how many sequences to fill by each, never more than there are items.

    Multiplicative weights look for the mix of configurations that covers every size evenly: sizes that the chosen
    configurations have covered less cost more in the next round. The mix is scaled to cover all items, rounded down.
    """
    if not len(sizes):
        return []
    weights, covered, used = np.ones(len(sizes)), np.zeros(len(sizes)), {}
    bound = max(1.0, float(sizes @ counts) / room)
    for _ in range(rounds):
        config = _best_configuration(weights / counts, sizes, counts, room)
        key = tuple(config)
        used[key] = used.get(key, 0) + 1
        # The share of its items that a size would have covered if all sequences were like this one.
        gain = np.minimum(config * bound / counts, 8.0)
        covered += gain
        weights = np.exp(-0.2 * (covered - covered.min()))
    left, out = counts.copy(), []
    for key, times in sorted(used.items(), key=lambda item: (-item[1], item[0])):
        config = np.array(key)
        inside = config > 0
        n = min(int(times / rounds * bound), int((left[inside] // config[inside]).min()))
        if n:
            left -= n * config
            out.append((config, n))
    return out


class _Runs:
    """Runs of equal sequences by the room left in them, and where the pieces of each length went."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, size: int):
        self.size, self.next_sequence = size, 0
        self.left = dict(zip(lengths.tolist(), counts.tolist()))
        self.placed = dict.fromkeys(self.left, 0)
        self.by_room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        self.some = bytearray(size + 1)
        self.out: list[tuple[int, int, int, int, int]] = []

    def open(self, n: int) -> tuple[int, int]:
        self.next_sequence += n
        return self.next_sequence - n, n

    def keep(self, room: int, first: int, n: int) -> None:
        if n:
            self.by_room[room].append((first, n))
            self.some[room] = 1

    def put(self, length: int, first: int, n: int, each: int, room: int) -> None:
        """Put ``each`` pieces of a length into every one of ``n`` sequences that have ``room`` left."""
        self.out.append((length, self.placed[length], first, each, self.size - room))
        self.placed[length] += n * each
        self.left[length] -= n * each

    def fill_by(self, config: list[list[int]], n: int) -> None:
        """Open ``n`` sequences and put one piece of each given class of lengths into every one."""
        runs = [(*self.open(n), self.size)]
        for lengths in config:
            after = []
            for first, n, room in runs:
                while n:
                    while not self.left[lengths[-1]]:
                        lengths.pop()
                    k = min(n, self.left[lengths[-1]])
                    self.put(lengths[-1], first, k, 1, room)
                    after.append((first, k, room - lengths[-1]))
                    first, n = first + k, n - k
            runs = after
        for first, n, room in runs:
            self.keep(room, first, n)

    def best_fit(self) -> None:
        """Put all other pieces, longest first, into the fullest sequences that still take them."""
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                room = self.some.find(1, length)
                if room < 0:
                    room = self.size
                    self.keep(room, *self.open(-(-self.left[length] // (room // length))))
                first, n = self.by_room[room].pop()
                self.some[room] = bool(self.by_room[room])
                each = room // length
                full = min(n, self.left[length] // each)
                if full:
                    self.put(length, first, full, each, room)
                    self.keep(room - each * length, first, full)
                elif self.left[length]:
                    full, rest = 1, self.left[length]
                    self.put(length, first, 1, rest, room)
                    self.keep(room - rest * length, first, 1)
                self.keep(room, first + full, n - full)


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``length, first rank, first sequence, pieces per sequence, offset``, sorted by length and rank: the
    pieces of that length from that rank on fill consecutive sequences from that offset.

    The program is worth most where lengths recur and fit only in certain company. Where they are spread evenly, rounding
    leaves it many pieces that fit badly, so the plan without it is made too and the one with fewer sequences is taken."""
    step = max(1, size // STEPS)
    steps = -(-lengths // step)
    classes = np.unique(steps)
    totals = np.array([counts[steps == c].sum() for c in classes], np.int64)
    plans = []
    for found in (solve_configurations(classes, totals, size // step), []):
        runs = _Runs(lengths, counts, size)
        members = {c: sorted(lengths[steps == c].tolist()) for c in classes}
        for config, n in found:
            runs.fill_by([members[c] for c, k in zip(classes, config) for _ in range(k)], n)
        runs.best_fit()
        plans.append(runs)
    out = np.array(min(plans, key=lambda runs: runs.next_sequence).out, np.int64).reshape(-1, 5)
    return out[np.lexsort((out[:, 1], out[:, 0]))]


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each. Pieces must have ``doc_id``, ``piece`` and a
    ``length`` from 1 to ``size``."""
    histogram = pieces.groupBy("length").agg(F.count("*").alias("n")).toPandas()
    plan = plan_sequences(histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64), size)
    # Lengths are at most the sequence length, so length and rank fit into one sortable number.
    keys = (plan[:, 0] << 48) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first_rank, sequence, each, offset = plan[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
        inside = rank - first_rank
        return pd.DataFrame({"sequence_id": sequence + inside // each, "offset": offset + inside % each * length})

    ranked = with_total_before(
        pieces.withColumn("_place", F.xxhash64("doc_id", "piece")).withColumn("_one", F.lit(1)), "length", "_place", "_one", "_rank"
    )
    return ranked.withColumn("_at", place("length", "_rank")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 4096) -> DataFrame:
    """Tokenise documents and pack them: one row per piece with its place. Repeated rows are packed each."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(staged(tokenised_pieces(docs, tokenizer_file, size), "packing-pieces"), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))
