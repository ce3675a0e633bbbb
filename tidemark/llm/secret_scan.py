"""Secret detection with one automaton for all rules.

The rules' regular expressions become one deterministic automaton (subset
construction, then minimisation) whose transitions are an array indexed by
state and byte. It reads every text once, for all rules together, and says
which rules can match. Only texts with such a mark are searched with the rules
themselves, for the exact spans.

Long texts are cut anywhere, and their parts are read side by side, each from the
state that the bytes before it suggest. Then the states are followed from part to
part; where a suggestion was wrong, the rest is read again from the right one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stages import column, id_type, map_texts, sized_batches


class Rule(NamedTuple):
    """``pattern`` finds matches, left to right; those whose group ``group``
    has fewer than ``least`` characters, or that leave an optional group out, are
    dropped. An optional group keeps a rule from reading a long run of characters
    again from each place in it where a match could start."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+(\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)?", 0, 30),
)


class Automaton(NamedTuple):
    """``step[state * 256 + byte]`` is the next state, ``marks[state]`` the bits
    of the rules that have matched by then. State 0 is the start."""

    step: np.ndarray
    marks: np.ndarray


class _Fragments:
    """Nondeterministic automaton: byte edges and empty edges between states."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset, int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, items, at: int, fold: bool, group: int, least: int) -> int:
        """Appends parsed regex ``items`` after state ``at``; returns the end."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                members = {value} if kind is op.LITERAL else set()
                for what, x in value if kind is op.IN else ():
                    members |= {x} if what is op.LITERAL else set(range(x[0], x[1] + 1))
                if fold:
                    members |= {ord(s) for m in members for s in (chr(m).lower(), chr(m).upper())}
                end = self.state()
                self.edges[at].append((frozenset(members), end))
                at = end
            elif kind is op.SUBPATTERN:
                number, flags, _, inner = value
                at = self.add(inner, at, fold or bool(flags & re.I), group, least if number == group else 1)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.empty[self.add(branch, at, fold, group, 1)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                low, high, inner = value
                if least > 1 and len(items) == 1:
                    low = least
                for _ in range(low):
                    at = self.add(inner, at, fold, group, 1)
                if high == op.MAXREPEAT:
                    end = self.add(inner, at, fold, group, 1)
                    self.empty[end].append(at)
                else:
                    for _ in range(high - low):
                        end = self.add(inner, at, fold, group, 1)
                        self.empty[at].append(end)
                        at = end
            else:
                raise ValueError(f"not supported in a rule: {kind}")
        return at


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """One minimal deterministic automaton that finds any rule anywhere.

    A least length is compiled in where one repeat makes up the whole group;
    elsewhere the automaton marks shorter matches too and the rule decides.
    """
    parts = _Fragments()
    start = parts.state()
    ends = {}
    for number, rule in enumerate(rules):
        ends[parts.add(parser.parse(rule.pattern), start, False, rule.group, rule.least)] = 1 << number

    def closure(states: Iterable[int]) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in parts.empty[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)

    alphabets = {members for edges in parts.edges for members, _ in edges}
    alike: dict[tuple, list[int]] = {}
    for byte in range(256):
        alike.setdefault(tuple(byte in a for a in alphabets), []).append(byte)
    group_of = np.empty(256, int)
    for i, group in enumerate(alike.values()):
        group_of[group] = i
    samples = [group[0] for group in alike.values()]

    first = closure([start])
    number = {first: 0}
    rows: list[list[int]] = []
    marks: list[int] = []
    order = [first]
    for states in order:
        marks.append(sum(bit for end, bit in ends.items() if end in states))
        edges = [edge for state in states for edge in parts.edges[state]]
        row = []
        for byte in samples:
            reached = closure([start, *(end for members, end in edges if byte in members)])
            if reached not in number:
                number[reached] = len(order)
                order.append(reached)
            row.append(number[reached])
        rows.append(row)
    return _minimal(np.array(rows), np.array(marks), group_of)


def _minimal(step: np.ndarray, marks: np.ndarray, group_of: np.ndarray) -> Automaton:
    """Merges states that no continuation tells apart, by refining classes.
    ``step`` has a column for each group of bytes that all rules treat alike."""
    classes = np.unique(marks, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([classes, classes[step]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == classes.max():
            break
        classes = finer
    order = np.unique(classes, return_index=True)[1]
    order = order[np.argsort(order, kind="stable")]
    rank = np.empty(len(order), int)
    rank[classes[order]] = np.arange(len(order))
    table = rank[classes[step[order]]][:, group_of]
    return Automaton(table.astype(np.int32).ravel(), marks[order])


def marked(automaton: Automaton, texts: list[bytes], part_bytes: int = 4096, before: int = 32) -> np.ndarray:
    """The bits of the rules that can match in each text.

    All texts are read side by side, one byte of each at a time; those longer than
    ``part_bytes`` in parts. What the state at a cut owes to the last ``before``
    bytes is always guessed right. The rest, such as being inside a long match,
    takes few different values, and each is tried for all later parts at once."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    parts = np.maximum(1, -(-sizes // part_bytes))
    owner, first = np.repeat(np.arange(len(texts)), parts), np.cumsum(parts) - parts
    offset = (np.arange(len(owner)) - first[owner]) * part_bytes
    begin, length = (np.cumsum(sizes) - sizes)[owner] + offset, np.minimum(part_bytes, sizes[owner] - offset)
    before = min(before, part_bytes)
    after: dict[tuple[int, int], tuple[int, int]] = {}  # part and state at its start: state at its end, marks

    def read_parts(some: np.ndarray, at_first: int) -> None:
        """Reads parts; the first of them, and those that begin a text, from ``at_first``."""
        state = np.full(len(some), at_first)
        cut = (offset[some] > 0) & (some != some[0])
        state[cut] = _read(automaton, data, begin[some[cut]] - before, np.full(cut.sum(), before), state[cut])[0]
        new = np.array([key not in after for key in zip(some.tolist(), state.tolist())], bool)
        some, state = some[new], state[new]
        ends, marks = _read(automaton, data, begin[some], length[some], state)
        after.update(zip(zip(some.tolist(), state.tolist()), zip(ends.tolist(), marks.tolist())))

    found = np.zeros(len(texts), np.int64)
    if texts:
        read_parts(np.arange(len(owner)), 0)
    for text, (start, count) in enumerate(zip(first.tolist(), parts.tolist())):
        state = 0
        for part in range(start, start + count):
            if (part, state) not in after:
                read_parts(np.arange(part, start + count), state)
            state, marks = after[part, state]
            found[text] |= marks
    return found


def _read(automaton: Automaton, data: np.ndarray, begin: np.ndarray, length: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reads stretches of ``data`` side by side, each from its own state. Returns
    their last states and the bits of all marks on the way."""
    order = np.argsort(-length, kind="stable")
    begin, length, state = begin[order], length[order], state[order]
    seen = np.zeros(len(begin), np.int64)
    running = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
    for t, n in enumerate(running):
        now = automaton.step[state[:n] * 256 + data[begin[:n] + t]]
        state[:n] = now
        seen[:n] |= automaton.marks[now]
    back = np.argsort(order)
    return state[back], seen[back]


def spans_of(rule: Rule, text: str) -> list[tuple[int, int]]:
    matches = re.finditer(rule.pattern, text, re.ASCII)
    return [m.span() for m in matches if m.end(rule.group) - m.start(rule.group) >= rule.least and None not in m.groups()]


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``kind,
    start, end`` (code points, end exclusive) by start, then in rule order.

    Matches of one rule don't overlap; those of different rules may. NULL texts
    have no spans; repeated rows are scanned each; an empty table gives no
    rows. Whole texts are read, without a shuffle.
    """
    automaton = compile_rules(rules)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, size=8 << 20):
            texts = column(batch, "text")
            bits = marked(automaton, [(t or "").encode() for t in texts])
            found: list[list] = [[] for _ in texts]
            for i in np.flatnonzero(bits):
                hits = [
                    (start, number, end)
                    for number, rule in enumerate(rules)
                    if bits[i] >> number & 1
                    for start, end in spans_of(rule, texts[i])
                ]
                found[i] = [{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in sorted(hits)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(texts, scan, f"doc_id {id_type(docs, doc_id)}, spans array<struct<kind:string,start:long,end:long>>")
