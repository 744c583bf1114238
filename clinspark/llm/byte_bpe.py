"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

Each piece of the split pattern is encoded in linear time. Its bytes are read as Latin-1 letters,
so that an Aho-Corasick automaton over the vocabulary finds the longest token at every position.
The encoder takes longest matches from the left; two neighbours are compatible if merging their
joint bytes gives back exactly these two, which is remembered for each pair. If no token fits, it
steps back and tries shorter ones. A sequence of compatible neighbours is what rank-ordered merging
of the whole piece gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clinspark.llm.arrow_text import id_and, text_slices

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries that a worker remembers, of pieces and of neighbours, before it starts afresh.
MEMORY = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], stop: int = 1) -> list[bytes]:
    """Plain BPE: join the neighbours of lowest joint rank, leftmost first, down to ``stop`` parts."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > stop:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks) * 2), i) for i in range(len(parts) - 1))
        if rank >= len(ranks) * 2:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class ByteBpe:
    """Encoder and decoder of one vocabulary.

    Pickling keeps the ranks only. A broadcast encoder is thus built once in each Python worker, and
    what it remembers of pieces serves all tasks of that worker.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {i: t for t, i in ranks.items()}
        self.digits = {i: str(i) for i in self.token}
        self.split = regex.compile(SPLIT_PATTERN)
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.prefix: dict[bytes, bytes] = {}
        self.widest = max(map(len, ranks))

    def __reduce__(self):
        return ByteBpe, (self.ranks,)

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes a token last, or None if merging never arrives at it."""
        if token not in self.parts:
            parts = merge_by_rank(token, self.ranks, stop=2)
            self.parts[token] = (parts[0], parts[1]) if len(parts) == 2 and len(token) > 1 else None
        return self.parts[token]

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether merging the joint bytes leaves these two tokens.

        Undoes the merges of both from the latest on: the two stay apart unless the parts that meet
        at their border would have merged before the merge that was just undone.
        """
        ranks, before = self.ranks, len(self.ranks) * 2
        while True:
            joint = ranks.get(left + right)
            if joint is not None and joint < before:
                return False
            of_left = ranks[left] if len(left) > 1 else -1
            of_right = ranks[right] if len(right) > 1 else -1
            if of_left > of_right:
                before, left = of_left, self.halves(left)[1]
            elif of_right >= 0:
                before, right = of_right + 1, self.halves(right)[0]
            else:
                return True

    def longest(self, letters: str) -> bytes:
        """The longest token that the letters begin with."""
        token = letters[: self.automaton.longest_prefix(letters)].encode("latin-1")
        return token if token in self.ranks else self.shorter(token)

    def shorter(self, token: bytes) -> bytes:
        """The longest token that is a proper beginning of these bytes, or none."""
        known = self.prefix.get(token)
        if known is None:
            known = token[:-1]
            while known and known not in self.ranks:
                known = known[:-1]
            if len(self.prefix) < MEMORY:
                self.prefix[token] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece, the same as rank-ordered merging gives."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters, widest, fits, prefix = piece.decode("latin-1"), self.widest, self.fits, self.prefix
        taken: list[bytes] = []
        dead: set[int] = set()
        at, size, left = 0, len(piece), b""
        token = self.longest(letters[:widest])
        while at < size:
            while token:
                if at + len(token) not in dead:
                    pair = (left, token)
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) >= MEMORY:
                            fits.clear()
                        fit = fits[pair] = (len(token) == 1 or self.halves(token) is not None) and (not left or self.compatible(left, token))
                    if fit:
                        break
                token = prefix[token] if token in prefix else self.shorter(token)
            if token:
                taken.append(token)
                at += len(token)
                left = token
                token = self.longest(letters[at : at + widest]) if at < size else b""
            elif taken:
                dead.add(at)
                token = taken.pop()
                at -= len(token)
                left = taken[-1] if taken else b""
            else:
                raise ValueError("the vocabulary lacks a single byte of the text")
        return [self.ranks[t] for t in taken]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, each match of the split pattern by itself; no special tokens."""
        ids: list[int] = []
        pieces = self.pieces
        for piece in self.split.findall(text):
            found = pieces.get(piece)
            if found is None:
                if len(pieces) >= MEMORY:
                    pieces.clear()
                found = tuple(self.encode_piece(piece.encode("utf-8", "surrogatepass")))
                if len(piece) <= 64:
                    pieces[piece] = found
            ids.extend(found)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.token.__getitem__, ids))


def encode_texts(texts: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode whole texts and decode them again, in the partitions the rows are in.

    Returns the id, ``n_tokens``, the SHA-256 ``ids_sha256`` of the comma-joined decimal ids, the
    SHA-256 ``decoded_sha256`` of the decoded bytes and, if ``keep_ids``, the ``token_ids``. Null
    and empty texts have no tokens. Other columns are ignored; repeated rows stay repeated.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for rows, _, _ in text_slices(batches, "text"):
            out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            all_ids = []
            for text in rows.column("text").to_pylist():
                ids = coder.encode(text or "")
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(",".join(map(coder.digits.__getitem__, ids)).encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(coder.decode(ids)).hexdigest())
                if keep_ids:
                    all_ids.append(ids)
            columns = [rows.column("id"), pa.array(out["n_tokens"], pa.int64()), pa.array(out["ids_sha256"]), pa.array(out["decoded_sha256"])]
            names = [id_column, *out]
            if keep_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = id_and(texts, id_column, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids)
    return texts.select(texts[id_column].alias("id"), texts[text_column].alias("text")).mapInArrow(encode, schema)
