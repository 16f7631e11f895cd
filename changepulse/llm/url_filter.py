"""URL filter: all wildcard rules run over a URL at once, as bits of one automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changepulse.llm.text_hashes import text_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Verdicts on hosts with their subdomains and on path prefixes; the longest rule that fits decides.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/"))

# Files that hold no prose, by ending, and names of sign-in and shop pages.
FILE_ENDINGS = ("7z", "apk", "avi", "bin", "bz2", "css", "dmg", "exe", "gif", "gz", "ico", "iso", "jar", "jpeg", "jpg", "js",
                "mov", "mp3", "mp4", "msi", "png", "rar", "svg", "tar", "tgz", "wav", "webm", "webp", "woff", "xz", "zip")
PAGE_NAMES = ("basket", "cart", "checkout", "login", "logout", "register", "signin", "signup", "wp-admin", "wp-login")


def page_globs(endings: tuple[str, ...] = FILE_ENDINGS, names: tuple[str, ...] = PAGE_NAMES) -> tuple:
    """Rules that block files with these endings and pages with these names, the pages below them too.

    Every glob holds a slash, so that none fits a host.
    """
    return tuple(("block", glob) for glob in (*[f"**/**.{ending}" for ending in endings],
                                              *[f"**/{name}{rest}" for name in names for rest in ("", "/**", ".*")]))


def canonical_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, pattern, 1), UPPER, LOWER), F.regexp_extract(whole, pattern, 2)


@dataclass(frozen=True)
class Automaton:
    """Shift-And masks of many globs, packed one after another into 64-bit words.

    Each glob has a start bit and a bit for each of its literal bytes. ``step[b]``
    marks the bits that may be entered with byte ``b``, ``stay[b]`` those that a
    wildcard lets stand on ``b``. ``starts`` and ``finals`` hold bit positions.
    """

    step: np.ndarray
    stay: np.ndarray
    starts: np.ndarray
    finals: np.ndarray

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Boolean matrix: which glob (column) fits which whole text (row)."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        state = np.zeros((len(sizes), self.step.shape[1]), np.uint64)
        np.bitwise_or.at(state, (slice(None), self.starts // 64), np.uint64(1) << (self.starts % 64).astype(np.uint64))
        begins, falling = offsets[:-1][order], -sizes[order]
        for k in range(int(sizes.max(initial=0))):
            left = int(np.searchsorted(falling, -k))  # texts longer than k come first
            read, now = data[begins[:left] + k], state[:left]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:left] = (moved & self.step[read]) | (now & self.stay[read])
        found = np.zeros((len(sizes), len(self.finals)), bool)
        found[order] = (state[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64)) & np.uint64(1)
        return found


def compile_globs(globs: list[str], any_case: int = 0) -> Automaton:
    """Pack globs into an automaton. ``*`` stands for any bytes but ``/``, ``**`` for any bytes at all.

    The last ``any_case`` globs take the letters A-Z in either case.
    """
    enters: list[tuple[int, int]] = []
    stays: list[tuple[int, bool]] = []
    starts, finals, bit = [], [], 0
    for number, glob in enumerate(globs, 1):
        raw, k = glob.encode(), 0
        starts.append(bit)
        while k < len(raw):
            if raw[k] == ord("*"):
                crosses = raw[k : k + 2] == b"**"
                stays.append((bit, crosses))
                k += 1 + crosses
            else:
                bit += 1
                letter = raw[k : k + 1]
                enters += [(bit, b[0]) for b in ({letter.lower(), letter.upper()} if number > len(globs) - any_case else {letter})]
                k += 1
        finals.append(bit)
        bit += 1
    step, stay = np.zeros((2, 256, bit // 64 + 1), np.uint64)
    for at, byte in enters:
        step[byte, at // 64] |= np.uint64(1 << at % 64)
    for at, crosses in stays:
        bytes_kept = np.array([b for b in range(256) if crosses or b != ord("/")])
        stay[bytes_kept, at // 64] |= np.uint64(1 << at % 64)
    return Automaton(step, stay, np.array(starts), np.array(finals))


def judge_urls(pages: DataFrame, url: str = "url", site_rules: tuple = SITE_RULES, page_rules: tuple = page_globs(),
               default: str = "allow", into: str = "judged") -> DataFrame:
    """Add the struct column ``into``: ``host``, ``path``, ``rule`` and ``verdict``.

    A site rule such as ``example.org/en/`` fits the host, its subdomains and
    the paths that start with its path. The longest one that fits gives rule
    and verdict (of equally long ones, the first listed). If none fits, rule
    is null and the first fitting glob of ``page_rules`` decides, whatever the
    case of its letters, else ``default``. A null or
    malformed URL has an empty host and path and gets the verdict of those.
    Rows and other columns stay, except a column named like ``into``.
    """
    ranked = sorted(site_rules, key=lambda rule: -len(rule[1]))
    automaton = compile_globs([g for _, rule in ranked for g in (f"{rule}**", f"*.{rule}**")]
                              + [glob for _, glob in page_rules], any_case=len(page_rules))
    rules = np.array([rule for _, rule in ranked] + [None] * (len(page_rules) + 1), object)
    verdicts = np.array([verdict for verdict, _ in (*ranked, *page_rules)] + [default], object)

    @F.arrow_udf(StructType([StructField("rule", StringType()), StructField("verdict", StringType())]))
    def judged(urls: pa.Array) -> pa.Array:
        fits = automaton.matches(urls)
        site = fits[:, : 2 * len(ranked)].reshape(len(fits), len(ranked), 2).any(axis=2)
        fits = np.concatenate([site, fits[:, 2 * len(ranked) :], np.ones((len(fits), 1), bool)], axis=1)
        first = fits.argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array(rules[first], pa.string()), pa.array(verdicts[first], pa.string())],
                                          ["rule", "verdict"])

    host, path = canonical_parts(F.col(url))
    found = pages.withColumn(into, F.struct(host.alias("host"), path.alias("path")))
    verdict = judged(F.concat(f"{into}.host", f"{into}.path"))
    return (found.withColumn(into, F.struct(F.col(f"{into}.host"), F.col(f"{into}.path"), verdict.alias("found")))
            .withColumn(into, F.struct(f"{into}.host", f"{into}.path", f"{into}.found.rule", f"{into}.found.verdict")))
