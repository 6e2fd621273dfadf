"""Byte-level BPE encoding and decoding of documents with a public vocabulary of ranks."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.textarrays import with_results

# Texts are split by this pattern, and each match is encoded by itself.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Matches remembered in a process, and their greatest length.
REMEMBERED, SHORT = 400_000, 40
# Pairs of tokens of which a process remembers whether they fit.
PAIRS = 1 << 18
# Above every rank.
NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by token, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Token ids, packed as little-endian 32-bit numbers, by match of the split pattern.

    A prefix of a match has exactly one valid encoding, so one last token. It is the token before
    which the prefix's own last token may stand. Keeping that token for each prefix encodes a match
    in one pass, and lets the pass go on when bytes are appended.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        # The rank of each token, and -1 for what tokens only end with.
        self._endings = {token[k:]: -1 for token in ranks for k in range(1, len(token))} | ranks
        self._halves: dict[int, tuple[int, int]] = {}
        self._known_fits = functools.lru_cache(PAIRS)(self.fits)

    def __reduce__(self):
        return Encoder, (self.ranks,)

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else self.ids(data, self.last_tokens(data))
        packed = np.array(ids, "<u4").tobytes()
        if len(match) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[match] = packed
        return packed

    def merged(self, data: bytes, below: int = NEVER) -> list[int]:
        """The encoding by its definition: join the neighbours of lowest rank as long as any of a rank below this can be joined."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens that are joined last to make this one; it must have several bytes."""
        known = self._halves.get(token)
        if known is None:
            known = self._halves[token] = tuple(self.merged(self.tokens[token], token))
        return known

    def fits(self, before: int, token: int) -> bool:
        """Whether token may follow the token before (-1: none) in an encoding.

        Both are taken apart again, what was joined last first. The tokens that meet at their
        border must at no time be joined before one of them is joined with its other neighbour.
        Of equal ranks, the left pair is joined first.
        """
        if before < 0:
            return True
        tokens, find = self.tokens, self.ranks.get
        left, right, left_ends, right_ends = before, token, NEVER, NEVER
        while True:
            rank = find(tokens[left] + tokens[right], NEVER)
            if rank < left_ends and rank <= right_ends:
                return False
            if left > right:
                if len(tokens[left]) == 1:
                    return True
                left_ends, left = left, self.halves(left)[1]
            else:
                if len(tokens[right]) == 1:
                    return True
                right_ends, right = right, self.halves(right)[0]

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of data, the empty one (-1) first; known: those of its first prefixes."""
        last = list(known or [-1])
        find, fits = self._endings.get, self._known_fits
        for end in range(len(last), len(data) + 1):
            start, tokens = end - 1, []
            while start >= 0 and (token := find(data[start:end])) is not None:
                if token >= 0:
                    tokens.append((last[start], token))
                start -= 1
            last.append(next(token for before, token in reversed(tokens) if fits(before, token)))
        return last

    def ids(self, data: bytes, last: list[int]) -> list[int]:
        out, end = [], len(data)
        while end:
            out.append(last[end])
            end -= len(self.tokens[last[end]])
        return out[::-1]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, SPLIT.findall(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The encodings of texts. New matches are taken in order, and each goes on from the prefix that it shares with the last."""
        split = [SPLIT.findall(text) for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        data, last = b"", [-1]
        for match in sorted({m for matches in split for m in matches if m not in self and len(m) <= SHORT}):
            before, data = data, match.encode()
            same = next((k for k, (a, b) in enumerate(zip(before, data)) if a != b), min(len(before), len(data)))
            last = self.last_tokens(data, last[:same + 1])
            self[match] = np.array(self.ids(data, last), "<u4").tobytes()
        return [b"".join(map(self.__getitem__, matches)) for matches in split]

    def edited(self, text: str, ids: bytes, new: str) -> bytes:
        """The encoding of new, an edited form of text with the encoding ids, made anew only near the edit."""
        same = len(os.path.commonprefix([text, new]))
        old = [m.span() for m in SPLIT.finditer(text)]
        # A match can depend on the text up to two matches on.
        kept = max(0, sum(end <= same for _, end in old) - 2)
        start = old[kept][0] if old else 0
        tail = len(os.path.commonprefix([text[same:][::-1], new[same:][::-1]]))
        resume = {begin + len(new) - len(text): k for k, (begin, _) in enumerate(old) if begin >= len(text) - tail}
        size = [len(self[text[a:b]]) for a, b in old]
        out = [ids[:sum(size[:kept])]]
        for match in SPLIT.finditer(new, start):
            if match.start() in resume and match.start() > start:
                out.append(ids[sum(size[:resume[match.start()]]):])
                return b"".join(out)
            out.append(self[match[0]])
        return b"".join(out)


def encode(docs: DataFrame, ranks: dict[bytes, int], drop: tuple[str, ...] = ()) -> DataFrame:
    """docs (with text) with ids, the text's token ids as packed little-endian unsigned 32-bit numbers.

    Null and empty texts have none. drop names columns to leave out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def compute(batch: pa.RecordBatch) -> list:
        return [pa.array(shared.value.encode_all([x.as_py() or "" for x in batch.column("text")]), pa.binary())]

    return with_results(docs, compute, "ids binary", drop, by="text")


def decode(encoded: DataFrame, ranks: dict[bytes, int], drop: tuple[str, ...] = ()) -> DataFrame:
    """encoded (with ids, as encode returns them) with decoded, the bytes that they stand for."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def compute(batch: pa.RecordBatch) -> list:
        find = shared.value.__getitem__
        return [pa.array((b"".join(map(find, np.frombuffer(x.as_buffer() or b"", "<u4").tolist())) for x in batch.column("ids")), pa.binary())]

    return with_results(encoded, compute, "decoded binary", drop, by="ids")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document: their number, a digest of their ids and one of the bytes decoded from these."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    both = decode(encode(docs, ranks, drop=("text",)), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
