"""URL filter: glob rules packed into bit masks and matched against every URL at once.

All rules are compiled into one wildcard automaton.  Each rule owns a run of
bits, one bit for every matched length, and all runs lie side by side in 64-bit
words.  Reading one byte shifts all runs by one place and masks them with the
byte's table entry, so every rule advances in the same few word operations,
and a whole batch of URLs advances together in numpy.

Rules match the canonical URL: host in lower case followed by the path,
without scheme, query and fragment.  In a rule ``*`` stands for any run of
characters other than ``/``, ``**`` for any run, ``?`` for one character other
than ``/`` and a backslash takes the next character literally.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from strata.llm.text import read_table, starts_of

SLASH = ord("/")
CONTINUATION = np.arange(0x80, 0xC0)  # second and later bytes of a UTF-8 character


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return f"{self.host}{self.path}"

    def globs(self) -> list[str]:
        """The same rule as globs: the host itself, and any subdomain."""
        literal = "".join(f"\\{c}" if c in "*?\\" else c for c in self.name)
        return [f"{literal}**", f"*.{literal}**"]


@dataclass(frozen=True)
class GlobRule:
    """A verdict for canonical URLs that match ``pattern``; earlier rules win over later ones."""

    pattern: str
    verdict: str


# Registries and languages the corpus takes or leaves out.
HOST_RULES = (
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
    HostRule("com", "/de/", "block"),
)
# Hosts that sell or track rather than write.
SPAM_RULES = tuple(GlobRule(pattern, "block") for pattern in (
    "*casino*/**", "*free-bets*/**", "*cheap-pills*/**", "ads-track.*/**", "*.ads-track.*/**"))


class GlobAutomaton:
    """All globs of a rule set as bit masks over 64-bit words."""

    def __init__(self, globs: list[str]) -> None:
        parsed = [_states(g) for g in globs]
        self.first = starts_of(np.array([len(p) for p in parsed], dtype=np.int64)) if parsed else np.zeros(0, np.int64)
        self.last = self.first + np.array([len(p) - 1 for p in parsed], dtype=np.int64)
        words = max(1, -(-sum(len(p) for p in parsed) // 64))
        self.enter = np.zeros((256, words), dtype=np.uint64)
        self.stay = np.zeros((256, words), dtype=np.uint64)
        for first, states in zip(self.first, parsed, strict=True):
            for i, (enter, stay) in enumerate(states):
                word, bit = divmod(int(first) + i, 64)
                self.enter[enter, word] |= np.uint64(1 << bit)
                self.stay[stay, word] |= np.uint64(1 << bit)
        self.start = _mask(self.first, words)
        self.final = _mask(self.last, words)

    def run(self, urls: list[bytes]) -> np.ndarray:
        """The words of every URL after its last byte; a rule matched if its final bit is set."""
        sizes = np.fromiter(map(len, urls), np.int64, len(urls))
        order = np.argsort(-sizes, kind="stable")
        text = np.frombuffer(b"".join(urls), dtype=np.uint8)
        at, ascending = starts_of(sizes)[order] if len(urls) else order, np.sort(sizes)
        states = np.tile(self.start, (len(urls), 1))
        one, carry = np.uint64(1), np.uint64(63)
        for i in range(int(sizes.max(initial=0))):
            alive = len(urls) - int(np.searchsorted(ascending, i, side="right"))
            byte, now = text[at[:alive] + i], states[:alive]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> carry
            states[:alive] = (moved & self.enter[byte]) | (now & self.stay[byte])
        ended = np.empty_like(states)
        ended[order] = states
        return ended

    def first_match(self, urls: list[bytes]) -> np.ndarray:
        """The position of the first glob that matches each URL, or -1."""
        ended = self.run(urls) & self.final
        found = np.full(len(urls), -1, dtype=np.int32)
        for i, last in enumerate(self.last):
            word, bit = divmod(int(last), 64)
            open_rows = np.flatnonzero((found < 0) & (ended[:, word] >> np.uint64(bit) & np.uint64(1)).astype(bool))
            found[open_rows] = i
        return found


def _mask(bits: np.ndarray, words: int) -> np.ndarray:
    out = np.zeros(words, dtype=np.uint64)
    np.bitwise_or.at(out, bits // 64, np.left_shift(np.uint64(1), (bits % 64).astype(np.uint64)))
    return out


def _states(glob: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each matched length: the bytes that lead to it, and the bytes that keep it (a wildcard run)."""
    none, every = np.zeros(0, dtype=np.int64), np.arange(256)
    not_slash = every[every != SLASH]
    states, i = [(none, none)], 0
    while i < len(glob):
        if glob.startswith("**", i):
            states[-1] = (states[-1][0], every)
            i += 2
        elif glob[i] == "*":
            states[-1] = (states[-1][0], np.union1d(states[-1][1], not_slash))
            i += 1
        elif glob[i] == "?":
            states.append((np.setdiff1d(not_slash, CONTINUATION), CONTINUATION))
            i += 1
        else:
            i += glob[i] == "\\" and i + 1 < len(glob)
            states += [(np.array([b]), none) for b in glob[i].encode()]
            i += 1
    return states


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for NULL and for text without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.split(url, "://", 2)[1]).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowered, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, url: str, host_rules: tuple[HostRule, ...] = HOST_RULES,
               glob_rules: tuple[GlobRule, ...] = SPAM_RULES, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    The longest host rule that fits decides and is named in ``rule``; where
    none fits, the first matching glob rule decides and is named in
    ``pattern``; else ``verdict`` is ``default``.  A NULL url, an empty one and
    one without ``://`` have an empty host and path, which no host rule fits.
    Rows are judged one by one, so repeated rows get the same verdict.
    """
    ranked = sorted(host_rules, key=lambda r: -len(r.name))
    globs = [(g, r.name, None, r.verdict) for r in ranked for g in r.globs()]
    globs += [(r.pattern, None, r.pattern, r.verdict) for r in glob_rules]
    automaton = GlobAutomaton([g for g, *_ in globs])

    @F.pandas_udf(IntegerType())
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series(automaton.first_match([u.encode() for u in urls]))

    host, path = host_and_path(F.col(url))
    found = pages.withColumns({"host": host, "path": path}).withColumn("pattern", matched(F.concat("host", "path")))
    at = F.col("pattern")

    def named(values: list[str | None]) -> Column:
        return F.get(F.array(*[F.lit(v).cast("string") for v in values]), F.when(at >= 0, at))

    return found.withColumns({"rule": named([n for _, n, _, _ in globs]),
                              "verdict": F.coalesce(named([v for *_, v in globs]), F.lit(default)),
                              "pattern": named([p for _, _, p, _ in globs])})


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each crawled page may enter the corpus, and the rule that says so."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, "url").select("page_id", "host", "path", "rule", "verdict", "pattern")
