"""Allow and block rules with wildcards, all matched at once against canonical URLs.

A rule's glob is matched against ``.host/path``: ``*`` stands for any characters but a slash, ``**`` for
any at all, everything else for itself. The leading dot lets ``*.example.com/`` fit the host itself and
its subdomains, but no other host that ends alike.

All globs lie side by side in the bits of a few 64-bit words. A bit is set while the URL read so far fits
the glob up to that character; each further character moves all bits of all globs in a few operations
(the Shift-And method), for all URLs of a batch together. The time does not depend on what the URLs hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.words import Texts, text_slices


@dataclass(frozen=True)
class Rule:
    """``name`` is reported; of all rules that fit a URL the one with the longest name decides."""

    name: str
    glob: str
    verdict: str


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with its subdomains, and for paths that begin alike: ``example.com/en/``."""
    return Rule(site, f"*.{site}**", verdict)


#: Words in host names that mark link farms and shops for pills; they decide where no site rule fits.
SPAM_HOSTS = [Rule(word, f"*{word}*/**", "block") for word in ("casino", "pills", "porn", "spam", "viagra")]


class GlobSet:
    """Globs compiled to bit masks: ``reach[c]`` holds the places that byte c leads to, ``stay[c]`` those it keeps."""

    def __init__(self, globs: list[str]):
        pieces = [[p for p in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.S)] for glob in globs]
        places = sum(1 + sum(p[:1] != b"*" for p in own) for own in pieces)
        bits = {name: np.zeros((256, places), bool) for name in ("reach", "stay")}
        begin, final, at = np.zeros(places, bool), [], -1
        for own in pieces:
            at += 1
            begin[at] = True
            for piece in own:
                if piece == b"**":
                    bits["stay"][:, at] = True
                elif piece == b"*":
                    bits["stay"][np.arange(256) != ord("/"), at] = True
                else:
                    at += 1
                    bits["reach"][piece[0], at] = True
            final.append(at)
        self.reach, self.stay = (self._packed(x) for x in bits.values())
        self.begin, self.final = self._packed(begin[None])[0], np.array(final, np.int64)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), -(-max(1, bits.shape[1]) // 64) * 64), bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def matches(self, texts: Texts) -> np.ndarray:
        """Whether each text (row) fits each glob (column) as a whole."""
        sizes = np.diff(texts.offsets)
        order = np.argsort(-sizes, kind="stable")
        state = np.broadcast_to(self.begin, (len(texts), len(self.begin))).copy()
        starts, longest = texts.offsets[:-1][order], sizes[order]
        active = len(order)
        for k in range(int(longest[0]) if len(order) else 0):
            while longest[active - 1] <= k:
                active -= 1
            now, byte = state[:active], texts.data[starts[:active] + k]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.reach[byte]) | (now & self.stay[byte])
        fits = np.empty((len(texts), len(self.final)), bool)
        fits[order] = (state[:, self.final // 64] >> (self.final % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return fits


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (between ``://`` and the next ``/``, ``?`` or ``#``; A to Z in lower case) and path (up to ``?`` or ``#``).

    Both are empty for a null URL and for one without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: list[Rule], others: list[Rule] = SPAM_HOSTS, default: str = "allow",
               id_column: str = "page_id") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    Where no rule fits, ``rule`` is null and the verdict comes from the first of ``others`` that fits, or is
    ``default``. Of rules with names of equal length the earlier one wins. A URL without a host fits
    no site rule. Further columns are ignored.
    """
    ranked = [*sorted(rules, key=lambda rule: -len(rule.name)), *others]
    globs = GlobSet([rule.glob for rule in ranked])
    names = pa.array([*(rule.name for rule in ranked[:len(rules)]), *[None] * (len(others) + 1)], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in ranked), default], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "canonical", 1 << 20):
            fits = np.concatenate([globs.matches(texts), np.ones((len(texts), 1), bool)], axis=1)
            first = pa.array(fits.argmax(axis=1))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(3)), names.take(first), verdicts.take(first)],
                                             [id_column, "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    kind = pages.schema[id_column].dataType.simpleString()
    return (pages.select(id_column, host.alias("host"), path.alias("path")).withColumn("canonical", F.concat(F.lit("."), "host", "path"))
            .mapInArrow(judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string"))
