"""Document fingerprints by consistent weighted sampling.

A text's terms are its runs of five words, weighted by how often each occurs. For every one of
``SAMPLES`` independent draws, each term gets Gamma(2,1) values r and c and a uniform b, all fixed
by the term. With t = floor(ln(weight)/r + b), the term with the least ln(c) - r*(t - b + 1) is the
draw's sample. Two texts share a sample with a probability equal to the generalised Jaccard
similarity of their weighted terms, so the share of equal samples estimates it.

All three values come from the term's 64-bit hash, by way of three exponential ones e, f and g:
c = e + f, r = ln(c/e) + g and b = g/r are independent and distributed as above. The value of a term
of weight one is then ln(e), and a heavier one's is ln(e) - r*t with t = floor((ln(weight) + g)/r).
So terms that occur once only need their least hash. The least value itself identifies the sampled
term and its t, so 16 bits of it are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plinth.llm import textbatch

SAMPLES = 64
WORDS_PER_TERM = 5
_BATCH_ROWS = 1000
_FACTORS = np.random.default_rng(977).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _exponential(hashes: np.ndarray) -> np.ndarray:
    """Exponentially distributed values, in the order of the hashes that they are made from."""
    return -np.log1p(-(hashes.astype(np.float64) + 0.5) * (1 - 2**-53) / 2**64)


def _repeated(terms: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term that occurs more than once in its text stands first, in order, and how often it occurs."""
    keys = terms ^ textbatch.mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    weight = np.diff(np.append(first, len(keys)))
    at, weight = order[first[weight > 1]], weight[weight > 1]
    order = np.argsort(at)
    return at[order], weight[order]


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit samples per text; a text without words has zeros only."""
    out = []
    for part in textbatch.slices(texts):
        terms, bounds = textbatch.shingles(*part.words(), WORDS_PER_TERM)
        text = np.repeat(np.arange(part.rows), np.diff(bounds))
        full = np.flatnonzero(np.diff(bounds))
        samples = np.zeros((part.rows, SAMPLES), np.uint16)
        if len(full):
            heavy, weight = _repeated(terms, text)
            log = np.log(weight)
            own = text[heavy]
            begin = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else own
            least = np.empty(part.rows)
            for k, factor in enumerate(_FACTORS):
                hashes = terms * factor
                least[full] = np.log(_exponential(np.minimum.reduceat(hashes, bounds[full])))
                if len(heavy):
                    e = _exponential(hashes[heavy])
                    f, g = (_exponential(textbatch.mix(hashes[heavy] + np.uint64(i))) for i in (1, 2))
                    r = np.log1p(f / e) + g
                    values = np.log(e) - r * np.floor((log + g) / r)
                    least[own[begin]] = np.minimum(least[own[begin]], np.minimum.reduceat(values, begin))
                samples[full, k] = textbatch.mix(least[full].view(np.uint64)) >> np.uint64(48)
        out.append(samples)
    return np.concatenate(out) if out else np.zeros((0, SAMPLES), np.uint16)


def to_text(samples: np.ndarray) -> list[str]:
    """Fingerprints as text, four hexadecimal digits a sample."""
    return [row.tobytes().hex() for row in samples.astype(">u2")]


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The estimated similarity of texts, row by row: the share of equal samples."""
    return (one == other).mean(axis=1)


def fingerprint(docs: DataFrame, columns: dict[str, str] | None = None,
                compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns of ``docs`` by fingerprints, and compare some of them row by row.

    ``columns`` maps a text column to the name of its fingerprint (default ``text`` to
    ``fingerprint``); ``compared`` maps a new column to the two text columns whose likeness it
    holds. All other columns are kept, but for those whose names the new ones take. A null text counts as empty; two texts without words are
    alike, and one without words is unlike any other. Equal texts of a batch are hashed once.
    """
    columns, compared = columns or {"text": "fingerprint"}, compared or {}
    kept = [c for c in docs.columns if c not in (*columns, *columns.values(), *compared)]
    names = [*kept, *columns.values(), *compared]

    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_ROWS):
                some = batch.slice(at, _BATCH_ROWS)
                texts = pa.concat_arrays([some.column(c).cast(pa.large_string()).fill_null("") for c in columns])
                coded = texts.dictionary_encode()
                samples = signatures(coded.dictionary)[coded.indices.to_numpy()].reshape(len(columns), -1, SAMPLES)
                of = dict(zip(columns, samples))
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(c) for c in kept), *(pa.array(to_text(of[c]), pa.string()) for c in columns),
                     *(pa.array(likeness(of[a], of[b]), pa.float64()) for a, b in compared.values())], names)

    schema = T.StructType([docs.schema[c] for c in kept]
                          + [T.StructField(c, T.StringType()) for c in columns.values()]
                          + [T.StructField(c, T.DoubleType()) for c in compared])
    return docs.select(*kept, *columns).mapInArrow(run, schema)
