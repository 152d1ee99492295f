"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
the forward algorithm, so no single segmentation has to be picked. The piece
probabilities are fitted by expectation maximisation on labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.llm.words import WordMemory

UNDETERMINED = "und"
#: Starts every word of the vocabulary.
WORD_START = "▁"
#: Longer runs of letters are scored in stretches of this length.
LONGEST_RUN = 24
#: A letter and the letters and marks, such as vowel signs, that follow it.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]{0,%d}" % (LONGEST_RUN - 1))


def codes(text: str, longest: int) -> Iterator[np.ndarray]:
    """For 1 to ``longest`` characters: a 64-bit code of each run of that length, the last ones padded."""
    letters = np.frombuffer(text.encode("utf-32-le") + bytes(4 * longest), "<u4").astype(np.uint64)
    total = np.zeros(len(text), np.uint64)
    for k in range(longest):
        total = total * np.uint64(0x9E3779B97F4A7C15) + letters[k : k + len(text)]
        yield total


class Pieces:
    """Pieces numbered from 1, found by the code of their letters."""

    def __init__(self, pieces: list[str]):
        self.size, self.tables = len(pieces) + 1, []
        for length in range(1, max(map(len, pieces), default=1) + 1):
            number = np.array([i + 1 for i, p in enumerate(pieces) if len(p) == length] or [-1])
            code = np.array([[*codes(p, length)][-1][0] for p in pieces if len(p) == length] or [0], np.uint64)
            order = np.argsort(code)
            self.tables.append((code[order], number[order]))

    def find(self, text: str) -> Iterator[np.ndarray]:
        """For each length, from 1 on: the piece of so many characters at each place of the text, -1 for none."""
        for (known, number), wanted in zip(self.tables, codes(text, len(self.tables))):
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            yield np.where(known[place] == wanted, number[place], -1)


def vocabulary(path: str) -> Pieces:
    """Pieces of letters from a public sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    letters = sorted(p for p in pieces if p and regex.fullmatch(rf"{WORD_START}?[\p{{L}}\p{{M}}]*", p))
    return Pieces(letters)


class Lattice:
    """All ways to cut some words into pieces.

    ``steps`` goes through the words from left to right: for each end and begin,
    the words that have a piece between them, and the pieces. Number 0 stands for any
    single character outside the vocabulary.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        self.length, self.words = np.array([len(w) + 1 for w in words]), np.arange(len(words))
        text = "".join([f"{WORD_START}{w} " for w in words])
        word = np.repeat(self.words, self.length + 1)
        begin = np.arange(len(text)) - np.repeat(np.cumsum(self.length + 1) - self.length - 1, self.length + 1)
        steps = []
        for k, piece in enumerate(pieces.find(text), 1):
            if k == 1:
                piece[(piece < 0) & (begin < self.length[word])] = 0
            at = np.nonzero(piece >= 0)[0]
            steps.append(np.stack([begin[at] + k, begin[at], word[at], piece[at]]))
        steps = np.concatenate(steps, axis=1)
        steps = steps[:, np.lexsort(steps[1::-1])]
        cuts = np.nonzero(np.any(np.diff(steps[:2]), axis=0))[0] + 1
        self.steps = [(s[0, 0], s[1, 0], s[2], s[3]) for s in np.split(steps, cuts, axis=1)]

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """``[end, word, language]``: probability of each word's first characters."""
        total = np.zeros((self.length.max() + 1, len(self.words), chance.shape[1]))
        total[0] = 1
        for end, begin, word, piece in self.steps:
            total[end, word] += total[begin, word] * chance[piece]
        return total

    def score(self, chance: np.ndarray) -> np.ndarray:
        """``[word, language]``: log-probability of each word."""
        return np.log(self.forward(chance)[self.length, self.words])

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``[piece, language]``: expected uses of each piece, each word being seen ``counts`` times."""
        ahead = self.forward(chance)
        behind = np.zeros_like(ahead)
        behind[self.length, self.words] = counts / ahead[self.length, self.words]
        pieces, uses = [], []
        for end, begin, word, piece in reversed(self.steps):
            step = behind[end, word] * chance[piece]
            behind[begin, word] += step
            pieces.append(piece)
            uses.append(ahead[begin, word] * step)
        pieces, uses = np.concatenate(pieces), np.concatenate(uses)
        return np.stack([np.bincount(pieces, u, len(chance)) for u in uses.T], axis=1)


def _normalised(used: np.ndarray) -> np.ndarray:
    """Probabilities from counts, with a tenth of a use added to each piece."""
    return (used + 0.1) / (used + 0.1).sum(0)


def fit(
    labelled: DataFrame,
    pieces: Pieces,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    texts_per_language: int = 2000,
    rounds: int = 2,
) -> tuple[list[str], np.ndarray]:
    """The languages and their piece probabilities.

    Learns from about ``texts_per_language`` texts of each language, chosen by a
    hash of their id. Rows without text or language are left out.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    chance = np.ones((pieces.size, len(languages)))
    if not languages:
        return languages, chance
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, texts_per_language / sizes[k])])
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(draw < share[F.col(lang_col)])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby(lang_col)[text_col]:
                words = Counter(w for t in texts for w in LETTERS.findall(t.lower()))
                if words:
                    yield pd.DataFrame({"word": list(words), "lang": languages.index(lang), "n": list(words.values())})

    words = sample.select(lang_col, text_col).mapInPandas(count, "word string, lang int, n bigint")
    words = words.groupBy("word").agg(*[F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))])

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.zeros(chance.shape)
        for batch in batches:
            for k in range(0, len(batch), 2000):
                part = batch.iloc[k : k + 2000]
                used += Lattice(list(part["word"]), pieces).expected(chance, part.iloc[:, 1:].to_numpy(float))
        piece, lang = np.nonzero(used)
        yield pd.DataFrame({"piece": piece, "lang": lang, "used": used[piece, lang]})

    chance = _normalised(np.zeros(chance.shape))
    words = words.persist()
    for _ in range(rounds):
        found = words.mapInPandas(expect, "piece int, lang int, used double")
        found = found.groupBy("piece", "lang").agg(F.sum("used").alias("used")).toPandas()
        used = np.zeros(chance.shape)
        used[found["piece"], found["lang"]] = found["used"]
        chance = _normalised(used)
    words.unpersist()
    return languages, chance


def word_scores(words: list[str], pieces: Pieces, chance: np.ndarray) -> np.ndarray:
    """``[word, language]`` log-probabilities, and the number of letter runs in the last column."""
    runs = [LETTERS.findall(w) for w in words]
    distinct = sorted({r for found in runs for r in found}, key=len)
    parts = [distinct[k : k + 2000] for k in range(0, len(distinct), 2000)]
    scores = np.concatenate([np.zeros((0, chance.shape[1])), *[Lattice(p, pieces).score(chance) for p in parts]])
    place = {r: i for i, r in enumerate(distinct)}
    rows = np.zeros((len(words), chance.shape[1] + 1))
    rows[:, -1] = [len(r) for r in runs]
    np.add.at(rows[:, :-1], np.repeat(np.arange(len(words)), rows[:, -1].astype(int)), scores[[place[r] for found in runs for r in found]])
    return rows


def detect(text: Column, languages: list[str], pieces: Pieces, chance: np.ndarray, session) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text.

    ``und`` with score 0 for texts that are NULL or have no letter. Of equally
    likely languages, the first by name is taken.
    """
    model = session.sparkContext.broadcast((languages, pieces, chance))

    @F.pandas_udf("lang_pred string, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, pieces, chance = model.value
        memory = WordMemory(lambda words: word_scores(words, pieces, chance))
        for texts in batches:
            found = []
            for rows in memory.rows(t.lower().split() if t else [] for t in texts):
                total = rows.sum(0)
                if not languages or not total[-1]:
                    found.append((UNDETERMINED, 0.0))
                    continue
                best = int(total[:-1].argmax())
                found.append((languages[best], float(1 / np.exp(total[:-1] - total[best]).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return scored(text)
