"""Published vocabularies for use within tasks: files are read where a job starts and
travel to the executors, which share no folder with it."""

from __future__ import annotations

import base64

import numpy as np
import sentencepiece
import tiktoken

#: How a text is cut before its bytes are merged.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class ByteTokens:
    """A byte-level BPE vocabulary from the bytes of its rank file. The end-of-text token
    has the first free id."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})
        self.bytes = [*sorted(tokens, key=tokens.get), END_OF_TEXT.encode()]

    def ids(self, text: str, special: bool) -> np.ndarray:
        """The text's ids; ``special`` decides whether an end-of-text token in it is one or plain text."""
        return self.coder.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


class PieceTokens:
    """A SentencePiece vocabulary from the bytes of its model file."""

    def __init__(self, model: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [self._bytes(i) for i in range(self.coder.vocab_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.coder.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.coder.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)
