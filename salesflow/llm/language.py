"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word can be cut
into pieces in many ways; its probability under a language is the sum over all of them, which the
forward algorithm gets in one pass.  A text's score is the product over its words.  The models are
fitted by expectation maximisation: each pass spreads a word's count over its segmentations.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shared import bound_batches, sample_of_groups, unused_name

#: Labelled documents of each language that a model is fitted on at most, and their greatest length.
FIT_ROWS, FIT_CHARS = 400, 50_000
FIT_PASSES = 2
VOCABULARY_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"
#: Longer runs of letters are cut into words of this length.
WORD_CHARS = 40
_WORDS = regex.compile(r"[\p{L}\p{M}]{1,%d}" % WORD_CHARS)
_LETTER = regex.compile(r"\p{L}")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(tokenizer_dir: str | None = None) -> list[str]:
    """The vocabulary's pieces that consist of letters only, in lower case, without word marks."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if regex.fullmatch(r"[\p{L}\p{M}]+", p))


class PieceModels:
    """Piece probabilities of several languages, and word scores under all of them at once."""

    def __init__(self, languages: list[str], pieces: list[str]):
        self.languages, self.longest = languages, max(map(len, pieces))
        hashes = np.array([_hash(np.array([list(map(ord, p))], np.uint64))[0, -1] for p in pieces])
        order = np.argsort(hashes)
        self.hashes, self.lengths = hashes[order], np.array([len(p) for p in pieces])[order]
        #: Row 0 is for single characters that the vocabulary lacks.
        self.probabilities = np.full((len(pieces) + 1, len(languages)), 1.0 / (len(pieces) + 1))

    def _find(self, chars: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Rows of the probabilities for chars[:, start:end] of equally long words; -1: no piece."""
        found, length = {}, chars.shape[1]
        for start in range(length):
            hashes = _hash(chars[:, start : start + self.longest])
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            row = np.where(self.hashes[at] == hashes, at + 1, -1)
            row[row[:, 0] < 0, 0] = 0
            for size in range(row.shape[1]):
                if (row[:, size] >= 0).any():
                    found[start, start + size + 1] = row[:, size]
        return found

    def _forward(self, found: dict, words: int, length: int) -> np.ndarray:
        table = np.vstack([self.probabilities, np.zeros(len(self.languages))])
        ways = np.zeros((length + 1, words, len(self.languages)))
        ways[0] = 1
        for (start, end), row in found.items():  # in the order of their starts
            ways[end] += ways[start] * table[row]
        return ways

    def log_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word under each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for rows, chars in _by_length(words):
            ways = self._forward(self._find(chars), len(rows), chars.shape[1])
            scores[rows] = np.log(np.maximum(ways[-1], 1e-300))
        return scores

    def fit(self, words: list[str], counts: np.ndarray, passes: int = FIT_PASSES) -> None:
        """Expectation maximisation; counts[word, language] says how often a word occurs."""
        groups = [(rows, chars.shape[1], self._find(chars)) for rows, chars in _by_length(words)]
        for _ in range(passes):
            table = np.vstack([self.probabilities, np.zeros(len(self.languages))])
            expected = np.full_like(self.probabilities, 0.01)
            for rows, length, found in groups:
                ways = self._forward(found, len(rows), length)
                onward = np.zeros_like(ways)
                onward[-1] = counts[rows] / np.maximum(ways[-1], 1e-300)
                for (start, end), row in reversed(found.items()):
                    used = table[row] * onward[end]
                    onward[start] += used
                    np.add.at(expected, np.maximum(row, 0), ways[start] * used)
            self.probabilities = expected / expected.sum(0)


def _hash(chars: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row of code points."""
    hashes, state = np.empty(chars.shape, np.uint64), np.full(len(chars), 7, np.uint64)
    for i in range(chars.shape[1]):
        state = (state ^ chars[:, i]) * _MIX
        state ^= state >> np.uint64(29)
        hashes[:, i] = state
    return hashes


def _by_length(words: list[str]):
    """(positions, matrix of code points) for the words of each length, in bounded portions."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for rows in np.array_split(same, -(-len(same) // 20_000)):
            text = "".join(words[i] for i in rows)
            yield rows, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64).reshape(-1, length)


def fit_models(
    labelled: DataFrame, text_col: str, lang_col: str, id_col: str, pieces: list[str], fit_rows: int = FIT_ROWS
) -> PieceModels | None:
    """Models of all languages in ``labelled``; None if no row has a text and a language.

    Word counts come from at most ``fit_rows`` documents of each language, chosen by a hash of their
    ids and none longer than FIT_CHARS characters, so the driver gets a bounded number of words however
    large the table is.  Predictions read whole texts of any length.
    """
    known = labelled.filter((F.length(text_col) <= FIT_CHARS) & F.col(lang_col).isNotNull())
    chosen = sample_of_groups(known.select(F.col(lang_col).alias("lang"), id_col), "lang", id_col, fit_rows)
    chosen = chosen.select(id_col).distinct()

    @F.udf("array<string>")
    def words_of(text):
        return _WORDS.findall(text.lower())

    counts = (
        known.join(F.broadcast(chosen), id_col)
        .select(F.col(lang_col).alias("lang"), F.explode(words_of(text_col)).alias("word"))
        .groupBy("lang", "word")
        .count()
        .toPandas()
    )
    if counts.empty:
        return None
    table = counts.pivot(index="word", columns="lang", values="count").fillna(0)
    models = PieceModels(list(table.columns), pieces)
    models.fit(list(table.index), table.to_numpy(float))
    return models


def identify(texts: list[str | None], models: PieceModels | None) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability given the text."""
    found, place, owner, number = [], {}, [], []
    for i, text in enumerate(texts):
        words = _WORDS.findall(text.lower()) if text else []
        found.append(bool(words) and models is not None and _LETTER.search(text) is not None)
        if found[-1]:
            number.extend([place.setdefault(w, len(place)) for w in words])
            owner.append((i, len(words)))
    languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if owner:
        per_word, ends = models.log_scores(list(place)), np.cumsum([n for _, n in owner])
        sums = np.add.reduceat(per_word[number], np.concatenate([[0], ends[:-1]]), axis=0)
        best = sums.argmax(1)
        sure = 1 / np.exp(np.maximum(sums - sums.max(1, keepdims=True), -700)).sum(1)
        for (i, _), language, probability in zip(owner, best, sure):
            languages[i], scores[i] = models.languages[language], probability
    return languages, scores


def predict_language(docs: DataFrame, models: PieceModels | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score.

    ``lang_pred`` is ``und`` with score 0 for null texts, texts without a letter and if nothing was
    learned.  Of languages with equal scores the first in alphabetical order wins.  Earlier columns of the
    names lang_pred and score are replaced.
    """
    bound_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = identify(list(texts), shipped.value)
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    found, others = unused_name(docs, "language"), [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn(found, predict(F.col(text_col))).select(*others, f"{found}.lang_pred", f"{found}.score")
