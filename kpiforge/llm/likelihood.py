"""Log-probabilities of documents under a subword lattice model.

An existing subword vocabulary splits a word in many ways. Its pieces get unigram scores from the training words, and a
forward recursion in log space adds up all segmentations of a word, so the score is the word's marginal probability
rather than that of one segmentation. Words seen in training are also pieces of their own, with discounted counts; the
discounted mass goes to the lattice, which therefore scores unseen words. White space bounds every segmentation, so a
document's probability is the product over its words and its end.

Word counts cover all training texts and are as large as the corpus makes them. Scores of the most frequent words, a
bounded number, travel with the tasks; all others are joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import slices, staged, table
from kpiforge.llm.hashing import word_hashes

BYTES_AT_ONCE = 4_000_000
#: Words that make up at least this share of the training words have their scores sent to every task. There can be no
#: more of them than the inverse of the share.
FREQUENT = 1 / 2_000_000
DISCOUNT = 0.5


def _words(texts: list[str]) -> list[list[bytes]]:
    return [t.encode("utf-8", "replace").lower().split() for t in texts]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: every word of all documents, and its count in those marked ``training`` (0 if in none)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, training = batch["text"].fillna("").tolist(), batch["training"].tolist()
            for part in slices([len(t) for t in texts], BYTES_AT_ONCE):
                learned, others = Counter(), set()
                for words, used in zip(_words(texts[part]), training[part]):
                    (learned if used else others).update(words)
                others.difference_update(learned)
                if learned or others:
                    yield pd.DataFrame({
                        "word": [w.decode() for w in (*learned, *others)], "n": [*learned.values(), *[0] * len(others)],
                    })

    return docs.select("text", "training").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lattice:
    """All segmentations of a word into pieces with log-probabilities. A word starts with the mark of the vocabulary;
    a character that no piece starts or continues is spelled in byte pieces."""

    MARK = "▁"

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.byte_scores = [scores.get(f"<0x{b:02X}>", min(scores.values())) for b in range(256)]

    def log_probability(self, word: str) -> float:
        """The natural logarithm of the summed probability of all segmentations."""
        text = self.MARK + word
        total = [0.0]
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - self.longest), end):
                score = self.scores.get(text[start:end])
                if score is not None:
                    paths.append(total[start] + score)
            if text[end - 1] not in self.scores:
                paths.append(total[-1] + sum(self.byte_scores[b] for b in text[end - 1].encode("utf-8", "replace")))
            top = max(paths)
            total.append(top + math.log(sum([math.exp(p - top) for p in paths])) if len(paths) > 1 else top)
        return total[-1]


def piece_scores(words: DataFrame, vocabulary_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a vocabulary, from how often they segment the words seen in training. Each
    distinct word counts once, because the pieces mostly score unseen words, which resemble the many rare ones. The
    vocabulary bounds the result."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        splitter = SentencePieceProcessor(model_file=vocabulary_file)
        counts = np.zeros(splitter.get_piece_size())
        for batch in batches:
            ids = splitter.encode(batch["word"].tolist(), num_threads=1)
            counts += np.bincount(np.concatenate([np.array(i, np.int64) for i in ids]), minlength=len(counts)) if ids else 0
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"piece": some, "n": counts[some].astype(np.int64)})

    from sentencepiece import SentencePieceProcessor

    splitter = SentencePieceProcessor(model_file=vocabulary_file)
    counts = np.full(splitter.get_piece_size(), 0.5)
    found = words.where("n > 0").select("word").mapInPandas(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    counts[found["piece"]] += found["n"]
    scores = np.log(counts / counts.sum())
    return {splitter.id_to_piece(k): float(s) for k, s in enumerate(scores) if not splitter.is_control(k) and not splitter.is_unknown(k)}


def score_documents(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Score whole documents after learning from those marked ``training``.

    Returns ``doc_id, n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (a smoothed word unigram model) and ``score`` (the lattice model), both as decimal logarithms. A null
    text is empty and has its end as the only token. Rows that repeat an id are scored each. Without training texts the
    pieces are equally likely.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = staged(count_words(docs), "likelihood-words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    in_words, distinct = int(totals[0]), int(totals[1])
    ends = docs.where("training").count()
    tokens, smooth = in_words + ends, in_words + ends + 0.5 * (distinct + (ends > 0) + 1)
    end = (ends + 0.5) / (tokens + 1)
    shared = docs.sparkSession.sparkContext.broadcast(piece_scores(words, vocabulary_file))

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(shared.value)
        for batch in batches:
            n = batch["n"].to_numpy()
            subword = np.exp([lattice.log_probability(w) for w in batch["word"]]) if len(batch) else np.empty(0)
            whole = np.maximum(n - DISCOUNT, 0) / max(1, in_words)
            rest = DISCOUNT * distinct / in_words if in_words else 1.0
            probability = (1 - end) * (whole + rest * subword)
            low = probability < 1e-290
            score = np.log10(np.where(low, 1.0, probability))
            # Very long words leave the range of a double; their logarithm is taken term by term.
            for k in np.flatnonzero(low):
                score[k] = (lattice.log_probability(batch["word"].iloc[k]) + math.log((1 - end) * rest)) / math.log(10)
            keys = word_hashes([w.encode("utf-8", "replace") for w in batch["word"]])[0] if len(batch) else np.empty(0, np.uint64)
            yield pd.DataFrame({"key": keys.view(np.int64), "n": n, "score": score})

    scored = staged(words.mapInPandas(score_words, "key long, n long, score double"), "likelihood-scores")
    top = scored.where(F.col("n") >= max(1.0, FREQUENT * in_words)).toPandas().sort_values("key", ignore_index=True)
    frequent = docs.sparkSession.sparkContext.broadcast(
        (top["key"].to_numpy(np.int64), np.log10((top["n"].to_numpy(float) + 0.5) / smooth), top["score"].to_numpy(float))
    )

    def sum_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, base, score = frequent.value
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in slices([len(t) for t in texts], BYTES_AT_ONCE):
                hashes, bounds = word_hashes([t.encode("utf-8", "replace").lower() for t in texts[part]])
                hashes = hashes.view(np.int64)
                n = np.diff(bounds)
                owner = np.repeat(np.arange(len(n)), n)
                at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                rare = np.split(hashes[~known], np.searchsorted(owner[~known], np.arange(1, len(n))))
                yield pd.DataFrame({
                    "row": batch["row"].iloc[part], "doc_id": batch["doc_id"].iloc[part], "n_tokens": n + 1,
                    "n_known": np.bincount(owner[known], minlength=len(n)),
                    "base": np.bincount(owner[known], base[at[known]], len(n)),
                    "score": np.bincount(owner[known], score[at[known]], len(n)),
                    "rare": rare,
                })

    summed = staged(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
            sum_frequent, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>"
        ),
        "likelihood-documents",
    )
    unigram = F.log10((F.col("n") + 0.5) / F.lit(float(smooth)))
    rare = (
        summed.select("row", F.explode("rare").alias("key")).join(scored, "key")
        .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("known"), F.sum(unigram).alias("base_rare"), F.sum("score").alias("score_rare"))
    )
    zero = F.lit(0.0)
    return summed.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_rare", zero) + math.log10((ends + 0.5) / smooth)).alias("base_score"),
        (F.col("score") + F.coalesce("score_rare", zero) + math.log10(end)).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a model that learns from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    return score_documents(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
