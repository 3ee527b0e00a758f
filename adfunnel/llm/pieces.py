"""SentencePiece encoding and decoding with byte-pair models, many words at a time.

A model's pieces are merged as the library merges them: in each word the pair whose piece
has the best score, the leftmost first.  All distinct words of a batch lie in one flat array
of symbols.  In every round the best pair of each word is found as a minimum per segment,
its occurrences are merged from the left, and the array is closed up again; words without
a pair left over drop out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.texts import slices, strings, text_bytes

SPACE = "▁"       # how pieces write a space
CODES = 0x110000       # characters that are no piece have the symbol: number of pieces + code point
NONE = np.int64(1) << 40


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... of all ranges, one range after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _ends(count: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(count)]).astype(np.int64)


@dataclass
class Pieces:
    """A model as arrays: ``pairs`` are sorted pairs of symbols, with the rank and symbol of their union."""
    bytes: list[bytes]
    first_byte: int
    begin: int
    end: int
    symbol: np.ndarray     # by code point
    pairs: np.ndarray
    rank: np.ndarray
    union: np.ndarray
    touching: np.ndarray   # sorted pairs of characters that stand side by side in some piece
    spaced: np.ndarray     # whether a piece starts with a space
    words: bool            # whether no piece goes on from a word to the next

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and symbol of the pieces that pairs of symbols make up (NONE where there is none)."""
        key = left * (len(self.bytes) + CODES) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = self.pairs[at] == key
        return np.where(known, self.rank[at], NONE), self.union[at]

    def merge(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of words given by code points, and how many each word has."""
        symbol = self.symbol[codes]
        opens = np.zeros(len(codes), bool)
        opens[starts] = True
        of_word = np.cumsum(opens) - 1
        # Nothing merges across characters that no piece holds side by side.
        key = codes[:-1] * CODES + codes[1:]
        at = np.minimum(np.searchsorted(self.touching, key), len(self.touching) - 1)
        opens[1:] |= self.touching[at] != key
        part, place = np.cumsum(opens), np.arange(len(codes))
        done = np.full(len(codes), -1, np.int64)
        rank, union = self._join(symbol, np.append(symbol[1:], 0))
        rank[np.append(part[1:] != part[:-1], True)] = NONE
        while len(symbol):
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(part))))
            over = best == NONE
            done[place[over]] = symbol[over]
            found = np.flatnonzero((rank == best) & ~over)
            # Of overlapping pairs every other one is merged, from the left.
            run = np.flatnonzero(np.diff(found, prepend=-2) != 1)
            found = found[(found - np.repeat(found[run], np.diff(np.append(run, len(found))))) % 2 == 0]
            found = self._before_better(found, symbol, union, rank, part)
            symbol[found] = union[found]
            keep = ~over
            keep[found + 1] = False
            moved = np.cumsum(keep) - 1
            changed = moved[found]
            symbol, part, place, rank, union = (x[keep] for x in (symbol, part, place, rank, union))
            touched = np.zeros(len(symbol) + 1, bool)    # the last place stands for the one before the first
            touched[changed] = touched[changed - 1] = True
            changed = np.flatnonzero(touched[:-1])
            after = np.minimum(changed + 1, max(len(symbol) - 1, 0))
            rank[changed], union[changed] = self._join(symbol[changed], symbol[after])
            rank[changed[(after == changed) | (part[after] != part[changed])]] = NONE
        left = done >= 0
        return done[left], np.bincount(of_word[left], minlength=len(starts))

    def _before_better(self, found: np.ndarray, symbol: np.ndarray, union: np.ndarray, rank: np.ndarray,
                       part: np.ndarray) -> np.ndarray:
        """The merges of each word up to the first that makes way for a pair as good as itself.

        That pair comes before the word's other merges, so these wait for another round.
        """
        first = np.flatnonzero(np.diff(part[found], prepend=-1))
        count = np.diff(np.append(first, len(found)))
        alone = np.repeat(count == 1, count)
        if alone.any():
            several = found[~alone]
            return np.sort(np.concatenate([found[alone], self._before_better(several, symbol, union, rank, part)])
                           ) if len(several) else found
        padded = np.append(symbol, [0, 0])
        follows = np.diff(found, prepend=-9) == 2
        before = np.where(follows, union[np.roll(found, 1)], padded[found - 1])
        near = (found > 0) & (part[found - 1] == part[found])
        ahead = found + 2 < len(symbol)
        ahead[ahead] = part[found[ahead] + 2] == part[found[ahead]]
        better = near & (self._join(before, union[found])[0] <= rank[found])
        better |= ahead & (self._join(union[found], padded[found + 2])[0] <= rank[found])
        earlier = np.cumsum(better) - better
        return found[earlier == np.repeat(earlier[first], count)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, with begin and end ids, and where each text's ids end."""
        column = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), SPACE, " ")
        lead = pc.if_else(pc.equal(pc.binary_length(column), 0), "", " ").cast(pa.large_string())
        data, ends = text_bytes(pc.binary_join_element_wise(lead, column, pa.scalar("", pa.large_string())))
        opens = np.zeros(len(data) + 1, bool)
        opens[ends] = True
        if self.words:
            opens[1:-1] |= (data[1:] == 32) & (data[:-1] != 32)
        cuts = np.flatnonzero(opens)
        words = strings(data, cuts).dictionary_encode() if len(data) else pa.array([], pa.large_string()).dictionary_encode()
        distinct, which = words.dictionary, words.indices.to_numpy()
        letters = pc.utf8_length(distinct).to_numpy().astype(np.int64)
        codes = np.frombuffer(text_bytes(distinct)[0].tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols, count = self.merge(codes, _ends(letters)[:-1])
        ids, count = self._with_bytes(symbols, count)
        chosen = count[which]
        flat = ids[_ranges(_ends(count)[:-1][which], chosen)]
        text_ends = _ends(chosen)[np.searchsorted(cuts, ends)]
        where = np.column_stack([text_ends[:-1], text_ends[1:]]).ravel()
        flat = np.insert(flat, where, np.tile([self.begin, self.end], len(column)))
        return flat.astype("<u4"), text_ends + 2 * np.arange(len(column) + 1)

    def _with_bytes(self, symbols: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids for symbols: characters that are no piece become the pieces of their bytes."""
        other = np.flatnonzero(symbols >= len(self.bytes))
        if not len(other):
            return symbols, count
        spelled = [chr(code).encode() for code in (symbols[other] - len(self.bytes)).tolist()]
        size = np.ones(len(symbols), np.int64)
        size[other] = list(map(len, spelled))
        ids = np.repeat(symbols, size)
        ids[_ranges(_ends(size)[other], size[other])] = np.frombuffer(b"".join(spelled), np.uint8) + self.first_byte
        return ids, np.diff(_ends(size)[_ends(count)])

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The texts of encoded ids, given as the bytes of a string column."""
        data, ends = text_bytes(tokens)
        ids, ends = np.frombuffer(data.tobytes(), "<u4").astype(np.int64), ends // 4
        size = np.array(list(map(len, self.bytes)))
        table = np.frombuffer(b"".join(self.bytes), np.uint8)
        first, count = _ends(size)[ids], size[ids]
        # The space before the first word was put there by the encoder.
        shown = np.flatnonzero(count)
        lead = shown[np.minimum(np.searchsorted(shown, ends[:-1]), max(len(shown) - 1, 0))] if len(shown) else shown
        lead = lead[(lead >= ends[:-1]) & (lead < ends[1:])] if len(shown) else lead
        lead = lead[self.spaced[ids[lead]]]
        first[lead] += 1
        count[lead] -= 1
        texts = strings(table[_ranges(first, count)], _ends(count)[ends])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([_readable(text) for text in texts.view(pa.large_binary()).to_pylist()], pa.large_string())
        return texts


def _readable(data: bytes) -> str:
    """Text with a replacement character for each byte that belongs to no character."""
    parts = []
    while data:
        try:
            parts.append(data.decode())
            break
        except UnicodeDecodeError as error:
            parts += [data[:error.start].decode(), "�"]
            data = data[error.start + 1:]
    return "".join(parts)


def load_pieces(path: str) -> Pieces:
    """Read a byte-pair model with byte pieces, a leading space and no other text normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte_ids = [i for i in range(len(names)) if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no pieces for single bytes")
    plain = {name: i for i, name in enumerate(names)
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    symbol = np.arange(CODES, dtype=np.int64) + len(names)
    for name, i in plain.items():
        if len(name) == 1:
            symbol[ord(name)] = i
    symbol[32] = symbol[ord(SPACE)]
    best_first = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}

    def known(text: str) -> int | None:
        return int(symbol[ord(text)]) if len(text) == 1 else plain.get(text)

    rows = sorted((known(name[:cut]) * (len(names) + CODES) + known(name[cut:]), best_first[model.get_score(i)], i)
                  for name, i in plain.items() for cut in range(1, len(name))
                  if known(name[:cut]) is not None and known(name[cut:]) is not None)
    pairs, rank, union = np.array(rows or [(-1, 0, 0)], np.int64).T
    code = lambda c: 32 if c == SPACE else ord(c)
    touching = sorted({code(a) * CODES + code(b) for name in plain for a, b in zip(name, name[1:])}) or [-1]
    content = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
               else bytes([i - byte_ids[0]]) if model.is_byte(i) else name.replace(SPACE, " ").encode()
               for i, name in enumerate(names)]
    return Pieces(content, byte_ids[0], model.bos_id(), model.eos_id(), symbol, pairs.copy(), rank.copy(), union.copy(),
                  np.array(touching, np.int64), np.array([name.startswith(SPACE) for name in names]),
                  all(a == SPACE or b != SPACE for name in plain for a, b in zip(name, name[1:])))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return strings(np.frombuffer(ids.tobytes(), np.uint8), ends * 4).view(pa.large_binary()).cast(pa.binary())


def encode_texts(docs: DataFrame, text: str = "text", tokens: str = "tokens", model: str | None = None) -> DataFrame:
    """Add each text's ids with begin and end ids, as little-endian 32-bit numbers in a binary column.

    A null text counts as empty.  A column named ``tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model or default_model()))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([_binary(*shared.value.encode(part)) for part in slices(batch, 2 << 20, 1 << 13)]
                                   or [pa.array([], pa.binary())])

    return docs.withColumn(tokens, encode(F.col(text)))


def decode_tokens(docs: DataFrame, tokens: str = "tokens", text: str = "decoded", model: str | None = None) -> DataFrame:
    """Add the text that ids stand for; no ids, or null, give an empty text.

    Ids of bytes that make up no character give a replacement character each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model or default_model()))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = slices(batch.fill_null(b"").view(pa.string()), 1 << 19)
            yield pa.concat_arrays([shared.value.decode(part).cast(pa.string()) for part in parts]
                                   or [pa.array([], pa.string())])

    return docs.withColumn(text, decode(F.col(tokens)))


def token_count(tokens: Column | str) -> Column:
    return F.floor(F.octet_length(tokens) / 4)
