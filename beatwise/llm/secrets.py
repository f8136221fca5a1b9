"""Secret scans through a trigram index.

Each shard of documents (a few megabytes of text) gets an inverted index from the trigrams that the rules
need to the documents that hold them. A rule's regular expression is turned into a Boolean query over
trigrams; only documents that the query lets through are searched with the expression itself. A rule
without mandatory trigrams is searched for in every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op, _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.words import LOWER, pieces, text_bytes


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned values, access key ids and long hexadecimal strings, then well-known token formats.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

SPANS = "array<struct<kind: string, start: int, end: int>>"

#: A query is a trigram, ("and" | "or", queries), or None if every document passes.
Query = int | tuple | None

_MOST_STRINGS, _WIDEST_CLASS = 64, 8


def _trigrams(text: str) -> list[int]:
    data = text.lower().encode()
    return [data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)]


def _all_of(queries: list[Query]) -> Query:
    queries = [q for q in queries if q is not None]
    return ("and", queries) if queries else None


def _any_of(queries: list[Query]) -> Query:
    return None if None in queries or not queries else ("or", queries)


def _read(nodes) -> tuple[set[str] | None, Query]:
    """The few strings that the nodes can match, if they are few; else None and a query for their matches."""
    found, strings = [], {""}

    def cut() -> None:
        found.append(_any_of([_all_of(_trigrams(s)) for s in strings]))
        strings.clear()
        strings.add("")

    for kind, value in nodes:
        own, query = None, None
        if kind is op.LITERAL:
            own = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= _WIDEST_CLASS:
            own = {chr(c) for _, c in value}
        elif kind is op.SUBPATTERN:
            own, query = _read(value[-1])
        elif kind is op.BRANCH:
            parts = [_read(branch) for branch in value[1]]
            own = set().union(*(s for s, _ in parts)) if all(s is not None for s, _ in parts) else None
            query = _any_of([q if s is None else _any_of([_all_of(_trigrams(x)) for x in s]) for s, q in parts])
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            own, _ = _read(value[2])
            own = own and own | {""}
        elif kind is op.MAX_REPEAT and value[0] > 0:
            own, query = _read(value[2])
            query, own = query if own is None else _any_of([_all_of(_trigrams(x)) for x in own]), None
        if own is not None and len(own) * len(strings) <= _MOST_STRINGS:
            joined = {a + b for a in strings for b in own}
            strings.clear()
            strings.update(joined)
        else:
            cut()
            found.append(query if own is None else _any_of([_all_of(_trigrams(x)) for x in own]))
    if not found:
        return strings, None
    cut()
    return None, _all_of(found)


def trigram_query(pattern: str) -> Query:
    """What trigrams, in lower case, a text must hold for the expression to match in it."""
    strings, query = _read(_parser.parse(pattern))
    return query if strings is None else _any_of([_all_of(_trigrams(s)) for s in strings])


def _leaves(query: Query) -> set[int]:
    if query is None:
        return set()
    return {query} if isinstance(query, int) else set().union(*map(_leaves, query[1]))


class Index:
    """Postings of one shard: for each trigram that some rule needs, the documents that hold it."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray) -> None:
        data, offsets = text_bytes(texts)
        data = LOWER[data].astype(np.uint32)
        self.documents = np.arange(len(texts))
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:] if len(data) > 2 else data[:0]
        at = np.flatnonzero(wanted[codes])
        owner = np.searchsorted(offsets, at, "right") - 1
        both = np.unique(codes[at].astype(np.int64) << 32 | owner)
        self.codes, self.owners = both >> 32, both & 0xFFFFFFFF

    def find(self, query: Query) -> np.ndarray:
        """The documents that a query lets through."""
        if query is None:
            return self.documents
        if isinstance(query, int):
            return self.owners[np.searchsorted(self.codes, query) : np.searchsorted(self.codes, query + 1)]
        held = [self.find(q) for q in query[1]]
        out = held[0]
        for more in held[1:]:
            out = np.intersect1d(out, more) if query[0] == "and" else np.union1d(out, more)
        return out


def spans_of(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """Per text of one shard the matches of all rules, by start and then in the order of the rules."""
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = np.zeros(1 << 24, bool)
    wanted[[t for q in queries for t in _leaves(q)]] = True
    return list(_search(texts, rules, queries, wanted))


def _search(texts: pa.Array, rules, queries, wanted) -> Iterator[list[dict]]:
    index = Index(texts, wanted)
    found: dict[int, list[tuple]] = {}
    for order, (rule, query) in enumerate(zip(rules, queries)):
        search = re.compile(rule.pattern).finditer
        if rule.group == 0 and rule.pattern.endswith("]+") and query is None:
            # A lone character class: asking for the least length at once finds the same runs, faster.
            search = re.compile(f"{rule.pattern[:-1]}{{{rule.least},}}").finditer
        for i in index.find(query).tolist():
            for m in search(texts[i].as_py() or ""):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found.setdefault(i, []).append((m.start(), order, m.end()))
    for i in range(len(texts)):
        yield [{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(found.get(i, []))]


def _scan(docs: DataFrame, schema, text: str, rules: tuple[Rule, ...], put) -> DataFrame:
    queries = [trigram_query(r.pattern) for r in rules]
    leaves = [t for q in queries for t in _leaves(q)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, bool)
        wanted[leaves] = True
        for batch in batches:
            for part in pieces(batch, text):
                yield put(part, list(_search(part.column(text), rules, queries, wanted)))

    return docs.mapInArrow(run, schema)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of `docs`: its key and `spans`, every secret's kind, start and end in code points.

    A null or empty text has no spans. Repeated rows and null keys are kept; other columns are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = own.select("key", F.lit(None).cast(SPANS).alias("spans")).schema
    found = _scan(own, schema, "text", rules, lambda part, spans: pa.RecordBatch.from_arrays(
        [part.column("key"), pa.array(spans, kind)], ["key", "spans"]))
    return found.withColumnRenamed("key", key)


def redact(text: str | None, spans: list[dict], mark: str = "[secret]") -> str | None:
    """The text with every span replaced by the mark; spans that touch or overlap become one."""
    if not spans:
        return text
    out, done, open_ = [], 0, False
    for s in spans:  # in order of their starts
        if s["start"] > done or not open_:
            out += [text[done : s["start"]], mark]
            open_ = True
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns of `docs`, with the secrets in `text` replaced by a mark; null texts stay null."""
    def put(part: pa.RecordBatch, spans: list[list[dict]]) -> pa.RecordBatch:
        i = part.schema.get_field_index(text)
        new = pa.array([redact(t.as_py(), s) for t, s in zip(part.column(i), spans)], part.schema.field(i).type)
        return pa.RecordBatch.from_arrays([new if k == i else c for k, c in enumerate(part.columns)], schema=part.schema)

    return _scan(docs, docs.schema, text, rules, put)
