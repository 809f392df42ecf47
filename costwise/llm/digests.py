"""Document fingerprints as quartile bucket digests.

Triplets of every second byte of a text are hashed into one of 256 buckets.
The digest says for each bucket in which quartile of all bucket counts its
count lies (two bits), and how long the text is.  Digests of texts that share
much agree in most buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS = 256
_CHUNK = 1 << 20
#: Length classes grow by a tenth each; two hex digits hold them.
_LENGTH_STEP = np.log(1.1)


def _bucket_counts(raw: np.ndarray) -> np.ndarray:
    """How many byte triplets fall into each bucket, counted in chunks of bounded memory."""
    counts = np.zeros(_BUCKETS, np.int64)
    for at in range(0, max(len(raw) - 4, 0), _CHUNK):
        part = raw[at:at + _CHUNK + 4].astype(np.uint32)
        packed = part[:-4] << 16 | part[2:-2] << 8 | part[4:]
        counts += np.bincount((packed * np.uint32(2654435761)) >> 24, minlength=_BUCKETS)
    return counts


def quartile_digest(text: str | None) -> str:
    """130 hex digits: the length class, then the quartiles of the 256 buckets."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = _bucket_counts(raw)
    limits = np.sort(counts)[[_BUCKETS // 4 - 1, _BUCKETS // 2 - 1, _BUCKETS * 3 // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles @ np.array([64, 16, 4, 1], np.uint8)
    length = min(255, int(np.log1p(len(raw)) / _LENGTH_STEP))
    return f"{length:02x}{packed.astype(np.uint8).tobytes().hex()}"


def _unpacked(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    quartiles = raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3
    return raw[:, 0].astype(int), quartiles.reshape(len(digests), -1).astype(int)


def digest_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """1 for equal digests, falling to 0 with the difference score.

    A bucket adds the square of its quartiles' distance, a length class beyond
    the second adds 4; the score is bounded by that of two unrelated digests.
    """
    (len_a, a), (len_b, b) = _unpacked(left), _unpacked(right)
    score = ((a - b) ** 2).sum(axis=1) + 4 * np.maximum(np.abs(len_a - len_b) - 2, 0)
    unrelated = 2.5 * _BUCKETS  # mean squared distance of two independent quartiles
    return pd.Series(1 - np.minimum(score / unrelated, 1.0))


def fingerprint(text: Column | str) -> Column:
    """Digest of a whole text; null counts as empty, and equal texts have equal digests."""
    digest = F.pandas_udf(lambda texts: pd.Series([quartile_digest(t) for t in texts], dtype=object), "string")
    return digest(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Likeness (0 to 1) of two digests; null if either is null."""

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        out, known = pd.Series(np.nan, index=a.index, dtype=object), a.notna() & b.notna()
        if known.any():
            out[known] = digest_likeness(a[known], b[known]).to_numpy()
        return out.where(known, None)

    return F.pandas_udf(compare, "double")(left, right)
