"""Find secrets in texts with one automaton for all rules.

The rules' regular expressions are compiled together: read backwards, joined into
one nondeterministic automaton, made deterministic by subset construction and
minimised. A single pass over a text's bytes, from its end, then tells every place
where a match of any rule starts. From there the rule's own expression gives the
extent of the match, leftmost first and without overlaps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op, _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``value`` group is shorter than ``least`` don't count.

    Expressions may use characters and sets of ASCII, groups, alternatives and greedy repeats.
    ``rest`` is what belongs to the secret after the expression, if it's there; it has no
    part in finding secrets, must match an empty text too, and may be any expression.
    """

    kind: str
    pattern: str
    least: int = 0
    rest: str = ""


#: A run shorter than its least length never hides a longer match, so the length of hex
#: digits and access keys stands in the expression; a short assigned value does hide what it covers.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A key's lines up to its END line; without one, the header and base64 lines that follow, the last of any length.
#: Line ends may be written as escapes, as in JSON.
_LINE_END = r"(?:\s|\\[rn])+"
_KEY_LINES = (
    r"(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_LINE_END}(?:(?:Proc-Type|DEK-Info): [^\r\n\\]+|[A-Za-z0-9+/]{{16,}}={{0,2}}))+"
    rf"(?:{_LINE_END}[A-Za-z0-9+/]{{1,15}}={{0,2}}(?=[\r\n\\\"']|$))?|)")
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY_LINES),
    Rule("hub_token", r"gh[opsur]_(?P<value>[A-Za-z0-9]+)", 36),
    Rule("chat_token", r"xox[abprs]-(?P<value>[A-Za-z0-9-]+)", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


class _Backwards:
    """Nondeterministic automaton of expressions read from right to left."""

    def __init__(self):
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, items, at: int, any_case: bool = False) -> int:
        """Put ``items`` behind state ``at``; returns the state after them."""
        for kind, what in reversed(list(items)):
            if kind is op.SUBPATTERN:
                at = self.add(what[3], at, any_case or bool(what[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in what[1]:
                    self.free[self.add(branch, at, any_case)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                least, most, inside = what
                for _ in range(least):
                    at = self.add(inside, at, any_case)
                end = self.state()
                self.free[at].append(end)
                if most is op.MAXREPEAT:
                    self.free[self.add(inside, end, any_case)].append(end)
                else:
                    for _ in range(most - least):
                        at = self.add(inside, at, any_case)
                        self.free[at].append(end)
                at = end
            else:
                end = self.state()
                self.steps[at].append((_bytes(kind, what, any_case), end))
                at = end
        return at

    def reach(self, states) -> frozenset[int]:
        """``states`` and all that follow without a byte."""
        seen, todo = set(states), list(states)
        while todo:
            new = [x for x in self.free[todo.pop()] if x not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)


def _bytes(kind, what, any_case: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {what}
    elif kind is op.IN and what[0][0] is not op.NEGATE and all(k in (op.LITERAL, op.RANGE) for k, _ in what):
        found = {c for k, x in what for c in (range(x[0], x[1] + 1) if k is op.RANGE else (x,))}
    else:
        raise ValueError(f"{kind} has no place in a rule")
    if max(found) > 127:
        raise ValueError("rules are over ASCII")
    return frozenset(found | {ord(f(chr(c))) for c in found for f in (str.upper, str.lower)} if any_case else found)


class Scanner:
    """Transition arrays of the minimal automaton of all rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.exact = [re.compile((r.pattern + r.rest).encode()) for r in rules]
        net = _Backwards()
        start = net.state()
        ends = [net.add(parser.parse(r.pattern), start) for r in rules]
        # Bytes that no rule tells apart share a column.
        sets = sorted({s for steps in net.steps for s, _ in steps}, key=sorted)
        kinds: dict[tuple[bool, ...], int] = {}
        self.columns = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
        first = [self.columns.index(k) for k in range(len(kinds))]
        begin = net.reach([start])
        number, todo, table = {begin: 0}, [begin], []
        for subset in todo:
            row = []
            for byte in first:
                after = net.reach({to for s in subset for on, to in net.steps[s] if byte in on}) | begin
                if after not in number:
                    number[after] = len(todo)
                    todo.append(after)
                row.append(number[after])
            table.append(row)
        starts = np.array([sum(1 << i for i, e in enumerate(ends) if e in s) for s in todo])
        self._minimise(np.array(table), starts)

    def _minimise(self, table: np.ndarray, starts: np.ndarray) -> None:
        """Merge states that agree on what starts there and on all that follows."""
        merged, n = np.unique(starts, return_inverse=True)[1], 0
        while merged.max() + 1 != n:
            n = merged.max() + 1
            merged = np.unique(np.column_stack([merged, merged[table]]), axis=0, return_inverse=True)[1].ravel()
        one = np.unique(merged, return_index=True)[1]
        # States where something starts come last, so that one comparison finds them.
        order = np.argsort(starts[one] > 0, kind="stable")
        rank = np.argsort(order)
        width = table.shape[1]
        self.states, self.starts = len(one), starts[one][order]
        self.next = (rank[merged[table[one[order]]]] * width).ravel().tolist()
        self.first_state = int(rank[merged[0]] * width)
        self.found_from, self.width = int((self.starts == 0).sum() * width), width

    def starts_in(self, data: bytes, block: int = 1 << 18) -> list[tuple[int, int]]:
        """``(place, bits of the rules)`` wherever a match starts, in ascending order."""
        found, state, step = [], self.first_state, self.next
        for high in range(len(data), 0, -block):
            low = max(0, high - block)
            path = [state := step[state + c] for c in data[low:high].translate(self.columns)[::-1]]
            if max(path) >= self.found_from:
                at = np.array(path)
                hits = np.flatnonzero(at >= self.found_from)
                found += zip((high - 1 - hits).tolist(), self.starts[at[hits] // self.width].tolist())
        return found[::-1]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(first character, end, number of the rule)`` by place, then by rule."""
        data = text.encode()
        ends, found = [0] * len(self.rules), []
        for at, bits in self.starts_in(data):
            for i, rule in enumerate(self.rules):
                if bits >> i & 1 and at >= ends[i]:
                    match = self.exact[i].match(data, at)
                    ends[i] = match.end()
                    if not rule.least or len(match["value"]) >= rule.least:
                        found.append((at, match.end(), i))
        if not text.isascii():
            done, chars, place = 0, 0, {}
            for at in sorted({x for a, b, _ in found for x in (a, b)}):
                chars += len(data[done:at].decode())
                done, place[at] = at, chars
            found = [(place[a], place[b], i) for a, b, i in found]
        return found


_scanners: dict[tuple[Rule, ...], Scanner] = {}


def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The worker's scanner for ``rules``, compiled on first use."""
    if rules not in _scanners:
        _scanners[rules] = Scanner(rules)
    return _scanners[rules]


def _listed(spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    return ",".join(f"{rules[i].kind}:{a}:{b}" for a, b, i in spans)


def scan_secrets(docs: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Secrets in each whole text of ``docs`` (doc_id, text; null: empty).

    Returns doc_id; n_assign, n_access and n_hex; base_sha256, the digest of the base
    kinds' spans; and spans, all of them as ``kind:start:end`` in characters, by start
    and then by rule. Repeated rows give repeated results; other columns are ignored.
    """
    rules, base = BASE_RULES + tuple(more_rules), len(BASE_RULES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner(rules).spans(x.as_py() or "") for x in batch["text"]]
            counts = [[sum(i == k for *_, i in x) for x in found] for k in range(base)]
            digests = [hashlib.sha256(_listed([s for s in x if s[2] < base], rules).encode()).hexdigest() for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in counts), pa.array(digests, pa.string()),
                 pa.array([_listed(x, rules) for x in found], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> str:
    """``text`` with each secret replaced by its kind in brackets; overlapping ones by the first one's."""
    out, done = [], 0
    for first, end, i in scanner(rules).spans(text):
        if first >= done:
            out += [text[done:first], f"[{rules[i].kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced and ``n_chars``, if there is one, counted again."""
    names, place = docs.columns, docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([x.as_py() and redact(x.as_py(), rules) for x in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([texts if i == place else c for i, c in enumerate(batch.columns)], names)

    out = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in names:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
