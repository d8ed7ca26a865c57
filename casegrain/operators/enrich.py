"""Model enrichment: summaries, outbound citations and passage embeddings through
pluggable backends.

Models run inside ``mapInArrow``: each task builds its backend once, sends rows in
batches (at most 96 passages per embedding request, one text per summary or citation
request), retries failures with Fibonacci back-off and then either fails the task or
writes a default, counting such fallbacks in an accumulator. Filters and projections
are applied before this stage because Catalyst cannot push them through Python.

Offline defaults keep the jobs runnable without a network: a native lead-sentence
summary, the native citation pattern extractor, and a signed feature-hashing embedding
(hashing trick, Weinberger et al. 2009) normalised to unit length.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import urllib.request
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

EMBEDDING_DIM = 1024
EMBED_BATCH = 96
#: About so many rows leave a task at once; a row with a vector takes kilobytes.
ROWS_AT_ONCE = 512


@dataclass(frozen=True)
class RetryPolicy:
    """``attempts`` tries in all, waiting Fibonacci multiples of ``first_delay`` between
    them (1, 1, 2, 3, 5, ... times the first delay)."""

    attempts: int
    first_delay: float

    def delays(self) -> list[float]:
        out, a, b = [], 1, 1
        for _ in range(max(self.attempts - 1, 0)):
            out.append(a * self.first_delay)
            a, b = b, a + b
        return out


SUMMARY_RETRY = RetryPolicy(attempts=30, first_delay=0.5)
CITATION_RETRY = RetryPolicy(attempts=30, first_delay=0.5)
EMBEDDING_RETRY = RetryPolicy(attempts=11, first_delay=1.0)


class RetriesExhausted(RuntimeError):
    pass


class PermanentModelError(ValueError):
    """A model answer that retrying cannot fix, such as a vector of the wrong length."""


def call_with_retry(fn: Callable[[], object], policy: RetryPolicy,
                    sleep: Callable[[float], None] = time.sleep):
    """Call ``fn`` until it succeeds or the policy's attempts run out."""
    delays = policy.delays()
    last: Exception | None = None
    for attempt in range(policy.attempts):
        try:
            return fn()
        except PermanentModelError:
            raise
        except Exception as exc:
            last = exc
            if attempt < len(delays):
                sleep(delays[attempt])
    raise RetriesExhausted(f"gave up after {policy.attempts} attempts: {last!r}") from last


# ---------------------------------------------------------------------------------
# Backends
# ---------------------------------------------------------------------------------

@lru_cache(maxsize=1 << 17)
def _word_number(word: str) -> int:
    """The first four bytes of the word's MD5, then one bit for its sign."""
    h = hashlib.md5(word.encode("utf-8")).digest()
    return int.from_bytes(h[:4], "big") << 1 | h[4] & 1


class HashingEmbedder:
    """Offline embedding: all lower-case words of a text hashed (MD5) into ``dim`` signed
    buckets and normalised to unit length. Frequent words are hashed once a task."""

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim
        self._word = re.compile(r"\w+")

    def embed(self, texts: Sequence[str]) -> list[array]:
        words = [self._word.findall((text or "").lower()) for text in texts]
        counts = [len(found) for found in words]
        numbers = np.fromiter(map(_word_number, chain.from_iterable(words)), np.int64, sum(counts))
        places = np.repeat(np.arange(len(texts)) * self.dim, counts) + (numbers >> 1) % self.dim
        out = np.bincount(places, (numbers & 1) * 2.0 - 1.0, len(texts) * self.dim).reshape(len(texts), self.dim)
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        norms[norms == 0] = 1.0
        return [array("d", vector.tobytes()) for vector in out / norms]


class HttpJsonModel:
    """A model served over HTTP that takes and returns JSON objects."""

    def __init__(self, url: str, timeout: float = 60.0, headers: dict | None = None):
        self.url = url
        self.timeout = timeout
        self.headers = {"Content-Type": "application/json", **(headers or {})}

    def post(self, payload: dict) -> dict:
        req = urllib.request.Request(self.url, data=json.dumps(payload).encode("utf-8"),
                                     headers=self.headers, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))


class HttpSummaryModel(HttpJsonModel):
    """``{"text"} -> {"summary"}``."""

    def summarize(self, text: str) -> str:
        return self.post({"text": text})["summary"]


class HttpCitationModel(HttpJsonModel):
    """``{"text"} -> {"citations": [{"full", "cite_type"}]}``; only ``full`` is kept."""

    def citations(self, text: str) -> list[str]:
        return [c["full"] for c in self.post({"text": text})["citations"]]


class HttpEmbeddingModel(HttpJsonModel):
    """``{"model", "input_type", "texts", "truncate"} -> {"embeddings"}``."""

    def __init__(self, url: str, model: str, input_type: str = "search_document",
                 truncate: str = "END", **kw):
        super().__init__(url, **kw)
        self.model, self.input_type, self.truncate = model, input_type, truncate

    def embed(self, texts: Sequence[str]) -> list[list[float]]:
        body = {"model": self.model, "input_type": self.input_type, "texts": list(texts),
                "truncate": self.truncate}
        return self.post(body)["embeddings"]


# ---------------------------------------------------------------------------------
# Batched application inside tasks
# ---------------------------------------------------------------------------------

def model_column(values: list, kind: pa.DataType) -> pa.Array:
    """Model outputs as an Arrow column; arrays of numbers are taken over without a Python object for each number."""
    if values and pa.types.is_list(kind) and all(isinstance(v, array) for v in values):
        ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values)).cast(kind.value_type)).cast(kind)
    return pa.array(values, kind)


def enrich_in_batches(df: DataFrame, input_col: str, output_col: str,
                      make_model: Callable[[], object], call: Callable[[object, list], list],
                      output_type, batch_size: int = 1, policy: RetryPolicy = SUMMARY_RETRY,
                      on_failure: str = "fail", default=None, failures=None,
                      null_input: str | None = None) -> DataFrame:
    """Apply a model to ``input_col`` in batches, adding ``output_col``.

    ``make_model`` builds the backend once per task; ``call(model, values)`` returns one
    output per value of a batch of at most ``batch_size``. A batch that still fails when
    the retries run out fails the task (``on_failure="fail"``) or gets ``default`` for
    each row (``"default"``), adding the number of rows to the ``failures`` accumulator.
    ``null_input`` replaces NULL inputs before the call.
    """
    if on_failure not in ("fail", "default"):
        raise ValueError("on_failure must be 'fail' or 'default'")
    from casegrain.session import ship_package

    ship_package(df.sparkSession)
    schema = StructType(df.schema.fields + [StructField(output_col, output_type, True)])
    input_at = df.columns.index(input_col)
    kind = to_arrow_type(output_type)
    step = -(-ROWS_AT_ONCE // batch_size) * batch_size

    def answers(model, values: list) -> Iterator:
        for start in range(0, len(values), batch_size):
            chunk = values[start:start + batch_size]
            try:
                result = call_with_retry(lambda: call(model, chunk), policy)
                if len(result) != len(chunk):
                    raise ValueError("model returned a different number of outputs")
            except RetriesExhausted:
                if on_failure == "fail":
                    raise
                if failures is not None:
                    failures.add(len(chunk))
                result = [default] * len(chunk)
            yield from result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = make_model()
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                values = part.column(input_at).to_pylist()
                if null_input is not None:
                    values = [null_input if v is None else v for v in values]
                yield pa.RecordBatch.from_arrays([*part.columns, model_column(list(answers(model, values)), kind)], schema.names)

    return df.mapInArrow(run, schema)


def summarize(corpus: DataFrame, enabled: bool = True,
              make_model: Callable[[], object] | None = None,
              policy: RetryPolicy = SUMMARY_RETRY) -> DataFrame:
    """Add ``generated_summary``: NULL when switched off; the first sentences natively
    when no model is given; else one model request per opinion, failing the task when
    retries run out. A NULL text is sent as the empty string."""
    if not enabled:
        return corpus.withColumn("generated_summary", F.lit(None).cast("string"))
    if make_model is None:
        from casegrain.operators.texts import lead_sentences

        return corpus.withColumn("generated_summary",
                                 lead_sentences(F.coalesce("plain_text", F.lit(""))))
    return enrich_in_batches(
        corpus, "plain_text", "generated_summary", make_model,
        lambda m, texts: [m.summarize(t) for t in texts], StringType(), batch_size=1,
        policy=policy, on_failure="fail", null_input="")


def outbound_citations(corpus: DataFrame, citations: DataFrame | None = None,
                       make_model: Callable[[], object] | None = None,
                       policy: RetryPolicy = CITATION_RETRY, failures=None,
                       reporters: list[str] | None = None) -> DataFrame:
    """Add ``outbound_citations``, never NULL.

    Without a model the native pattern extractor is used (its reporter vocabulary comes
    from ``citations``). With a model, each text is one request; a NULL text or a
    failure after the retries gives an empty array and is counted in ``failures``.
    """
    if make_model is None:
        return _native_outbound(corpus, citations, reporters)

    def call(model, texts):
        return [[] if t is None else list(model.citations(t)) for t in texts]

    return enrich_in_batches(
        corpus, "plain_text", "outbound_citations", make_model, call,
        ArrayType(StringType(), True), batch_size=1, policy=policy, on_failure="default",
        default=[], failures=failures)


def _native_outbound(corpus: DataFrame, citations: DataFrame | None,
                     reporters: list[str] | None) -> DataFrame:
    from casegrain.operators.citations import citation_pattern, reporter_vocabulary

    if reporters is None:
        reporters = reporter_vocabulary(citations) if citations is not None else []
    found = F.regexp_extract_all(F.col("plain_text"), F.lit(citation_pattern(reporters)), 0)
    return corpus.withColumn("outbound_citations",
                             F.coalesce(found, F.array().cast("array<string>")))


def as_numbers(vectors: Sequence) -> list:
    return [v if isinstance(v, array) else list(map(float, v)) for v in vectors]


def embed_passages(passages: DataFrame, make_model: Callable[[], object] | None = None,
                   batch_size: int = EMBED_BATCH, policy: RetryPolicy = EMBEDDING_RETRY,
                   dim: int = EMBEDDING_DIM, check_dim: bool = True) -> DataFrame:
    """Add ``embedding`` to passage rows, at most ``batch_size`` passages per request.

    With ``check_dim`` a vector of the wrong length fails the task; without it such rows
    are kept for the index's reject split. The passage text and its id always come from
    the input, never from what a service echoes.
    """
    make_model = make_model or (lambda: HashingEmbedder(dim))

    def call(model, texts):
        vectors = as_numbers(model.embed(texts))
        if check_dim:
            for v in vectors:
                if len(v) != dim:
                    raise VectorLengthError(f"expected {dim} values, got {len(v)}")
        return vectors

    return enrich_in_batches(
        passages, "text", "embedding", make_model, call, ArrayType(DoubleType(), True),
        batch_size=batch_size, policy=policy, on_failure="fail", null_input="")


class VectorLengthError(PermanentModelError):
    pass
