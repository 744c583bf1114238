"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text stands for each language. A text is parsed from the left into
the longest phrases that occur in that text; the language that needs the fewest phrases, each
weighted by the cost of pointing into its training text, wins. Texts are parsed in pieces of equal
length, all pieces of a slice at once, so that one step is a table lookup for thousands of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinspark.llm.arrow_text import id_and, text_slices

UNDETERMINED = "und"

# Characters that one piece has, and symbols of the automata: a gap between words, the most frequent
# letters of the training texts and one for all others, which ends a phrase.
PIECE = 256
SYMBOLS = 128


def suffix_automaton(text: list[int], symbols: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: next state by state and symbol, 0 if none."""
    follow: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for symbol in text:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(1)
        state = last
        while state and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state:
            target = follow[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    table = np.zeros((len(follow), symbols), np.int32)
    for state, out in enumerate(follow):
        for symbol, target in out.items():
            table[state, symbol] = target
    return table


class LanguageModel:
    """Suffix automata of labelled texts, one for each language.

    Pickling keeps the texts only. A broadcast model is thus small, and its automata are built once
    in each Python worker.
    """

    def __init__(self, training: dict[str, str]):
        self.training = training
        self.languages = sorted(training)
        folded = {k: training[k].lower() for k in self.languages}
        letters: dict[str, int] = {}
        for text in folded.values():
            for c in text:
                if c.isalpha():
                    letters[c] = letters.get(c, 0) + 1
        kept = sorted(letters, key=lambda c: (-letters[c], c))[: SYMBOLS - 2]
        self.symbol = np.zeros(0x110000, np.uint8)
        self.symbol[[i for i in range(0x110000) if chr(i).isalpha()]] = SYMBOLS - 1
        self.symbol[[ord(c) for c in kept]] = np.arange(1, len(kept) + 1)
        tables, self.start, total = [], [], 0
        self.cost = np.zeros(len(self.languages))
        for k, language in enumerate(self.languages):
            text = self._symbols([folded[language]])[0]
            own = suffix_automaton(text[text < SYMBOLS - 1].tolist(), SYMBOLS)
            tables.append(np.where(own > 0, own + total, 0))
            self.start.append(total + 1)
            total += len(own)
            self.cost[k] = np.log2(len(text) + 2)
        self.follow = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(SYMBOLS, np.int32)

    def __reduce__(self):
        return LanguageModel, (self.training,)

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts with one gap between words, and the number of symbols of each."""
        size = np.array([len(t) for t in texts], np.int64)
        symbols = self.symbol[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        text = np.repeat(np.arange(len(texts)), size)
        keep = symbols > 0
        keep[1:] |= symbols[:-1] > 0
        return symbols[keep], np.bincount(text[keep], minlength=len(texts))

    def phrases(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Phrases that each text parses into, by text and language."""
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = (np.cumsum(sizes) - sizes)[owner] + nth * PIECE
        length = np.minimum(sizes[owner] - nth * PIECE, PIECE)
        order = np.argsort(-length, kind="stable")
        begin, length, owner = begin[order], length[order], owner[order]
        start = np.array(self.start, np.int32)[:, None]
        state = np.repeat(start, len(owner), axis=1)
        count = np.ones((len(start), len(owner)), np.int32)
        for step in range(int(length.max(initial=0))):
            live = int(np.searchsorted(-length, -step))
            symbol = symbols[begin[:live] + step]
            reached = self.follow[state[:, :live] * SYMBOLS + symbol]
            ended = reached == 0
            count[:, :live] += ended
            first = self.follow[start * SYMBOLS + symbol]
            state[:, :live] = np.where(ended, np.where(first > 0, first, start), reached)
        return np.stack([np.bincount(owner, c, len(sizes)) for c in count], axis=1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: how much cheaper the best parse is than the next best."""
        symbols, sizes = self._symbols([t.lower() for t in texts])
        has_letter = np.bincount(np.repeat(np.arange(len(sizes)), sizes), symbols > 0, len(sizes)) > 0
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cost = self.phrases(symbols, sizes) * self.cost
        best = np.argmin(cost, axis=1)
        ordered = np.sort(cost, axis=1)
        score = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if cost.shape[1] > 1 else np.ones(len(texts))
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter, strict=True)]
        return names, np.where(has_letter, np.clip(score, 0, 1), 0.0)


def train(labelled: DataFrame, documents: int = 32, excerpts: int = 10, characters: int = 160, id_column: str = "doc_id") -> LanguageModel:
    """Fit on ``documents`` texts of each language, the smallest by a hash of their ids.

    ``labelled`` has ``text`` and ``lang``; rows without either are passed over. A text of up to
    ``excerpts * characters`` characters enters its language's automaton whole, a longer one by that
    many excerpts, spread evenly from its beginning to its end.
    """
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64(id_column), id_column)
    # Ids first: texts would be sorted along.
    ranked = known.select(id_column, "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= documents)
    chosen = known.where(F.col(id_column).isin([r[0] for r in ranked.select(id_column).collect()]))
    step = (F.length("text") - characters) / (excerpts - 1)
    spread = F.transform(F.sequence(F.lit(0), F.lit(excerpts - 1)), lambda k: F.substring(F.col("text"), F.floor(k * step).cast("int") + 1, F.lit(characters)))
    sample = F.when(F.length("text") <= excerpts * characters, F.array("text")).otherwise(spread)
    parts: dict[str, list[str]] = {}
    for row in chosen.select("lang", sample.alias("sample")).orderBy("lang", F.xxhash64(id_column), id_column, "sample").collect():
        parts.setdefault(row["lang"], []).extend(row["sample"])
    return LanguageModel({lang: " ".join(texts) for lang, texts in parts.items()})


def identify_languages(texts: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred`` and ``score`` from 0 to 1. Null texts and texts without a letter
    are ``und`` with score 0; ties go to the first language in order. Other columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            names, score = shared.value.predict([t or "" for t in rows.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(names), pa.array(score, pa.float64())], [id_column, "lang_pred", "score"])

    return texts.select(texts[id_column].alias("id"), texts["text"]).mapInArrow(predict, id_and(texts, id_column, "lang_pred string, score double"))
