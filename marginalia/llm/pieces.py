"""The pieces of a SentencePiece BPE vocabulary as arrays that Spark tasks can use.

The model is read once, on the driver, and travels to the tasks as a few small arrays.  Only
models that leave text as it is (identity normalisation, spaces kept, a space put before the
text) and spell unknown characters in bytes are taken; others raise ``ValueError``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import sentencepiece

SPACE = "▁"  # how SentencePiece writes a space


def model_path(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """A model file in ``tokenizer_dir``, which defaults to the variable TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load(path: str) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    if processor.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
        raise ValueError(f"{path}: the model changes the text before it splits it")
    if processor.id_to_piece(processor.piece_to_id("<0x00>")) != "<0x00>":
        raise ValueError(f"{path}: the model has no byte pieces")
    return processor


def scored_pieces(processor: sentencepiece.SentencePieceProcessor) -> dict[str, tuple[int, float]]:
    """Id and score of every ordinary piece, written with plain spaces."""
    return {processor.id_to_piece(i).replace(SPACE, " "): (i, processor.get_score(i))
            for i in range(processor.get_piece_size())
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
                    or processor.is_unused(i))}


def joined_bytes(pieces) -> np.ndarray:
    """[a, b] is true if some piece holds byte a right before byte b.

    Text can be cut between any other two bytes without changing how it is split.
    """
    table = np.zeros((256, 256), bool)
    for piece in pieces:
        data = np.frombuffer(piece.encode(), np.uint8)
        table[data[:-1], data[1:]] = True
    table[:, 128:192] = True  # never inside a character
    return table


@dataclass
class Merges:
    """Merge rules between symbols.  A symbol is a piece or a single character of one.

    ``keys`` holds left * n + right of each mergeable pair, sorted; ``ranks`` its priority
    (0 first) and ``results`` the symbol it makes.  ``early`` marks symbols that take part in
    a merge at least as urgent as the one that made them.
    """

    characters: np.ndarray  # sorted code points
    n: int
    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    early: np.ndarray
    known: np.ndarray  # of each character: it is a piece itself
    joined: np.ndarray

    @classmethod
    def of(cls, pieces: dict[str, tuple[int, float]]) -> Merges:
        characters = sorted({c for piece in pieces for c in piece})
        symbols = {c: i for i, c in enumerate(characters)}
        for piece in pieces:
            symbols.setdefault(piece, len(symbols))
        n = len(symbols) + 1  # the last one stands for any other character
        order = {score: k for k, score in enumerate(sorted({s for _, s in pieces.values()}, reverse=True))}
        rules = []
        for piece, (_, score) in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    rules.append((left * n + right, order[score], symbols[piece]))
        keys, ranks, results = (np.array(x, np.int64) for x in zip(*sorted(rules), strict=True))
        made = np.full(n, -1)
        made[results] = ranks
        early = np.zeros(n, bool)
        for side in (keys // n, keys % n):
            early[side[ranks <= made[side]]] = True
        return cls(np.array([ord(c) for c in characters]), n, keys, ranks, results, early,
                   np.array([c in pieces for c in characters]), joined_bytes(pieces))
